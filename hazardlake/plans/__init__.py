"""Batch jobs, one function of (spark, tables_dir) per job, with SQL stating several of them."""
