"""Reading and writing tables: declared schemas, Parquet, CSV and incrementally updated tables."""
