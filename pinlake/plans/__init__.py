"""Ready-to-run jobs: each reads a data folder's tables and returns the result frame.

Every function takes ``(spark, data_dir)``; the folder holds one
``<table>.parquet`` per table. Parameters a job needs beyond the tables are
keyword arguments with the defaults a scheduled run uses.
"""
