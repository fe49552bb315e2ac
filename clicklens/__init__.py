"""clicklens: clickstream and ad-click analytics on Spark DataFrames.

Batch analyses work on the action log (``user_visit_action``): category
rankings, session rankings, page-to-page conversion and page dwell time.
Ad analyses work on the raw ad-click topic (``ads_log``): daily counters,
blacklisting of heavy clickers, per-area top ads and the click trend, both as
batch jobs and as Structured Streaming jobs.

Every analysis is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
