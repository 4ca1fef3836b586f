"""hazardlake: natural-hazard event analytics on Spark.

Earthquake GeoJSON feed polls, satellite fire-detection CSV snapshots and the
JSON message topics that carry both hazards become validated, deduplicated,
located and severity-graded tables; per-window statistics, threshold alerts
with a cooldown, and several storage formats are built on top. Every operator
is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function, so the
same code serves batch jobs and Structured Streaming queries.

Packages:

* ``sources``   - reading topic envelopes, feed polls, fire CSV snapshots,
                  stored collections.
* ``functions`` - column expressions: time parsing, place splitting,
                  severity grading, coordinates, text formatting.
* ``operators`` - DataFrame operators: decoding, validation, first-arrival
                  dedup, reverse geocoding, metrics, alerts, sinks.
* ``plans``     - the batch jobs, one function per job, each taking
                  ``(spark, tables_dir)``.
* ``streaming`` - the Structured Streaming jobs and their stateful steps.

``python -m hazardlake --list`` lists the jobs; ``python -m hazardlake <job>
<tables_dir> <output>`` runs one.
"""

__version__ = "0.1.0"
