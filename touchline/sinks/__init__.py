"""Writers for Parquet directories, catalog tables, SQL databases and batch logs."""
