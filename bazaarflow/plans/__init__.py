"""End-to-end jobs.  Functions named after a job take ``(spark, tables_dir)``
and return a DataFrame; the other functions take and return DataFrames."""
