"""Input schemas and readers: the Parquet tables, monthly bar CSV files and
per-version metric CSV folders."""
