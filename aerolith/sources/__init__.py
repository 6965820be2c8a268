"""Readers and named tables: Parquet tables with declared schemas, file and
line streams, delimited and text files, the session catalog and JDBC."""
