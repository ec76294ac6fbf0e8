"""Writers: Parquet tables, lake JSON documents and delimited exports."""
