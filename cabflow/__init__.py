"""cabflow: shift inference and fleet indicators for taxi and for-hire trip records on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans the scans, joins and aggregations. Jobs in
``cabflow.plans`` compose them into the monthly shift run, the backfill, the
indicator refresh and the reports built on top of them.
"""

__version__ = "0.1.0"
