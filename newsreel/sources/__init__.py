"""Readers and writers: Parquet tables, delimited files, archives, JSON
hand-off, CSV reports and the versioned keyed table store."""
