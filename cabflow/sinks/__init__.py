"""Writers: month-partitioned tables, checked loads and upserts on plain Parquet."""
