"""shoplens: customer purchase analytics on Spark.

The library turns a customer snapshot, a purchase feed and a customer change feed into clean
tables, lifetime metrics, recency/frequency/monetary (RFM) scores and segments, churn tiers,
cohort and sales reports, k-means clusters, and streaming or incremental versions of the same
tables. Every operator is a function from DataFrames to a DataFrame built on Spark SQL and
MLlib; the caller owns the SparkSession.

Subpackages:

* ``sources``    - raw readers with declared schemas, sinks, synthetic data generators.
* ``functions``  - column expressions: normalization, money, RFM rules, skew-safe joins,
                   exact selection.
* ``operators``  - cleaning, profile and scoring, reports, cohorts, history, clustering.
* ``plans``      - runnable jobs over a folder of raw tables (``job(spark, source_dir)``).
* ``streaming``  - Structured Streaming and incremental versions of the clean tables.
"""

__version__ = "0.1.0"
