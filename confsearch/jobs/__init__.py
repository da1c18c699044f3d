"""Runnable jobs: each takes ``(spark, data_dir)`` -- a folder of parquet tables -- plus
optional parameters, and returns the result DataFrame.  Reference SQL, where a job's result
can be stated in SQL, sits beside the job as a constant named ``<JOB>_SQL``; it runs on DuckDB
over the same tables registered as views under their names and serves as an independent check.
"""
