"""Named queries: each reads a folder of stored tables and runs one job.

Every function takes ``(spark, base)``, where ``base`` is the folder that
holds ``<table>.parquet`` datasets, and returns a DataFrame without running
an action.  Modules also carry SQL statements of the results (``*_SQL``)
over tables registered under their own names.
"""
