"""Table I/O for Parquet directories, warehouses, CSV, SQL databases and the catalog."""
