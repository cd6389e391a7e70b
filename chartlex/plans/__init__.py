"""End-to-end jobs.  Each ``*_job(spark, base)`` reads the tables under ``base``
(``<base>/<table>.parquet``) and returns the job's result as a DataFrame."""
