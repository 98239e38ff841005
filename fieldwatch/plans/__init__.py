"""Named jobs: each binds operators to a folder of monitoring tables.

Every job takes ``(spark, folder, ...)``, where ``folder`` holds one Parquet file
per table (``<folder>/<table>.parquet``), and returns a DataFrame.  Jobs that
write take their output locations as parameters; when none is given they write
below the session's shared checkpoint folder.
"""
