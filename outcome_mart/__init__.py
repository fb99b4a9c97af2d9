"""outcome_mart: animal-shelter outcome events as a Spark star-schema warehouse.

The package turns raw outcome records (a CSV-shaped export and a paged JSON
feed) into cleaned, typed rows, builds three flavours of star schema over
them, checks their keys, loads them into files, catalog tables or JDBC
databases, and answers reporting questions over them.  Every step is a
DataFrame or Spark SQL plan; nothing routes event rows through the driver.

Layout:

* ``functions``  column expressions (null tokens, splitting, parsing, ages)
* ``operators``  generic DataFrame operators (keys, checks, joins, aggregates)
* ``sources``    readers and writers (export, feed, snapshots, tables, HTTP)
* ``plans``      the pipelines and reports built from the pieces above
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       runnable jobs of the form ``job(spark, source_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
