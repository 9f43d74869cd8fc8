"""syncframe: keep analytics tables in sync with paginated JSON feeds, on Spark.

The library flattens and links time entries, deduplicates and upserts feed
pulls into versioned Parquet tables with additive schema evolution, and
reports hours, match rates and reconciliation checks as DataFrames.
"""
