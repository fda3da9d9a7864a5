"""Readers for Parquet tables, the paginated ticket API and its landed responses."""
