"""waferline: wafer-fab analytics on Apache Spark.

The library turns the raw daily feeds of a wafer fab (equipment sensor
readings, nested wafer process logs, yield results) into date-partitioned
fact tables and answers the reporting questions asked of them: yield
KPIs, yield over time, process conditions against yield, failure
breakdowns, tool commonality and data-quality checks.

Everything is expressed with Spark's DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans the work and it scales out with
the cluster.  Operators are plain functions from DataFrames to a
DataFrame; only ``sources``, ``plans`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
