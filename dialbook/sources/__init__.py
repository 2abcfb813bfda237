"""Reading and writing: declared schemas, Parquet tables, CSV files and feeds."""
