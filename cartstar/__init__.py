"""cartstar: a Spark-native star-schema warehouse for e-commerce clickstreams.

The package turns a nested browser-event log (events carrying option lists and
carts of items that carry their own option lists) into a star schema of five
dimensions and two facts, then into revenue reports, audits and analytics.
Every job is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans it and the same code runs on a laptop or a
cluster.

Layout:

* ``cartstar.sources``   declared schemas, validated readers, the table store
* ``cartstar.functions`` column expressions: prices, alloy names, keys, dates, money
* ``cartstar.operators`` reusable DataFrame operators: flattening, pivots, lookups
* ``cartstar.plans``     the jobs: facts, dimensions, reports, audits, analytics
* ``cartstar.streaming`` Structured Streaming versions of the incremental jobs
* ``cartstar.jobs``      (spark, source_dir) entry points, one per job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
