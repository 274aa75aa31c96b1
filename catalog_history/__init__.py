"""Product-catalogue snapshot warehouse on Spark.

Crawled listing snapshots of a shop are cleaned, flattened and loaded into a
star schema: a type-2 product dimension with surrogate keys and a periodic
sales snapshot fact whose rows point at the product's current version.
Every step is a function from DataFrames to a DataFrame; reading and writing
happen at the edges (``sources``), complete jobs live in ``plans`` and
incremental ingestion in ``streaming``.
"""

__all__ = ["schemas", "session"]
