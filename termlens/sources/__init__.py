"""I/O for Parquet tables, CSV files, databases, the warehouse and scratch storage."""
