"""Writers: run-partitioned tables, CSV exports, views and JDBC tables."""
