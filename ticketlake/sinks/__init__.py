"""Writers for atomically committed Parquet tables and for relational databases."""
