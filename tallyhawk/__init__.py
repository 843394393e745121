"""tallyhawk: merchant order, cart and return monitoring on Apache Spark.

The package turns a shop's operational tables (purchases, cart items, return
requests and their lines, merchants) into windowed merchant metrics, a wide
daily snapshot, a formatted week-over-week report and a set of data-quality,
state-merging and streaming jobs.  Every job is a DataFrame plan: Spark
partitions, shuffles and aggregates the work; Python only declares the plan.

Layout:

* ``sources``   -- table readers with declared schemas, the watch list, sinks
* ``functions`` -- Column-level helpers: time windows, rates, text formatting
* ``operators`` -- reusable DataFrame operators (windowed aggregation, joins,
  de-duplication, positions, unpivot, ranking, sketches)
* ``plans``     -- the metric, snapshot, report, quality and state jobs
* ``streaming`` -- Structured Streaming versions of the incremental jobs
* ``jobs``      -- one ``(spark, base_dir)`` entry point per job
"""

__version__ = "0.1.0"
