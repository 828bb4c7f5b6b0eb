"""shopflow: clickstream analytics for an online shop, built on Spark.

The library loads shop events from CSV event files or message topics,
validates them, routes views and purchases to their topics, keeps running
view and purchase counts per product and ranks the most viewed and most
purchased products per event-time window.  Every operator is a plain
function from DataFrame to DataFrame, shared by batch jobs and
checkpointed Structured Streaming jobs.

Subpackages:

* ``functions`` - column expressions (line parsing, message validation,
  JSON string handling, UTC text formatting).
* ``sources`` - readers and writers for event files and topics.
* ``operators`` - routing, counting, windowing, ranking, sketches and
  skew-safe ordered scans.
* ``plans`` - the batch jobs, each a function ``(spark, tables_dir)``.
* ``streaming`` - the checkpointed streaming jobs.
"""

__version__ = "0.1.0"
