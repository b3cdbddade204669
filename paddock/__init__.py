"""paddock: qualifying-position forecasting for timed motorsport sessions on Apache Spark.

The library turns raw timing-feed tables (race calendar, lap timing, qualifying
classifications, forecast requests) into per-driver features, trains boosted
regression trees for many championships at once, scores target sessions and
evaluates them.  Every step is a DataFrame transformation so the same code runs
on a laptop and on a cluster.

Sub-packages
------------
sources    declared schemas, table readers, feed ingest, landing and CSV sinks
functions  column expressions (lap seconds, recency weight, position label)
operators  table operators: current versions, lap and result aggregates, ranks
plans      composed jobs: scans, feature building, forecasts, backtests, reports
models     distributed histogram boosting, sampling, binning and metrics
streaming  Structured Streaming jobs over the lap feed
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
