"""Readers and writers: Parquet and JDBC tables, CSV deliveries, exports and test traffic."""
