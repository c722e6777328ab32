"""Storage for results: Parquet tables, relational tables and fitted models."""
