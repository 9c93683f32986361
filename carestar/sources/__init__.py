"""Readers and writers: the landed feed and its manifest, CSV files and the Parquet warehouse."""
