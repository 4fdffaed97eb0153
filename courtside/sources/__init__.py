"""Readers and writers: text lines, delimited fields, CSV, JSON, Parquet, LIBSVM,
partitioned and versioned tables, and stored SQL scripts."""
