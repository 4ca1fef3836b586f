import sys

from hazardlake.cli import main

sys.exit(main())
