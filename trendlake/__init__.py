"""trendlake: a Spark-native trending-questions engine for a Q&A site's data dump.

The library turns raw XML dump lines into Parquet tables, counts each post's
favorites and comments over trailing 7, 14 and 28-day horizons, builds the
trending feed of active questions with their parsed tags, and ranks it for
tag requests under eight metrics.  Around that core sit daily and backfill
jobs, publishing to a relational table, tag analytics, data-quality checks,
archive discovery, streaming variants and a few graph and sketch queries.

Every operator is a function from DataFrames to a DataFrame (or from Columns
to a Column); I/O lives in ``trendlake.sources`` and ``trendlake.plans``.
"""

__version__ = "0.1.0"
