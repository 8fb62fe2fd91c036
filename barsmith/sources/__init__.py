"""Readers and writers: Parquet tables, JDBC stores, the bar topic, vendor feeds."""
