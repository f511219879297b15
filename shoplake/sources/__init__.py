"""Reading and writing shop tables: schema-checked Parquet, JDBC, JSON outputs."""
