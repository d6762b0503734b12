"""eventide: incremental ingestion and analytics of landed event files on Spark.

CSV batches land in a bucket; eventide reads their records, infers column
types, sets malformed records aside, upserts the rest by key into a typed
event table, publishes filtered views that flatten the JSON metadata, and
reports data quality, load history and statement cost as DataFrames.
"""

__version__ = "0.1.0"
