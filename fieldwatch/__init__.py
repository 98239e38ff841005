"""fieldwatch: Spark jobs for monitoring field-data collection.

The package reads survey submissions, daily consent-form snapshots, anomaly
ledgers and workflow run logs, and turns them into monitoring tables, Parquet
exports and ready-to-send messages.  Every job is a DataFrame or Structured
Streaming transformation, so it runs the same way on a laptop and on a cluster.

Layout:

* ``functions``  column expressions shared by the jobs (dates, text, tables).
* ``sources``    table loading, file listings, CSV form reading, storage helpers.
* ``operators``  ``DataFrame -> DataFrame`` transformations, one module per domain.
* ``plans``      named jobs that bind the operators to a folder of tables and,
                 where the job writes, to output locations.
* ``streaming``  Structured Streaming jobs over the run status feed.
"""

__version__ = "0.1.0"
