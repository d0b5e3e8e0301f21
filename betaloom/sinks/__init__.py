"""Writers for Parquet tables, reports and named CSV files."""
