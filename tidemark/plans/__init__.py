"""Runnable jobs: each reads the landed tables under a folder and returns a DataFrame.

Every job has the signature `job(spark, data_dir, ...)`.  Where a job's result
can be stated in SQL, a DuckDB statement over views named like the tables sits
beside it as a `*_SQL` constant, used to test the job.
"""
