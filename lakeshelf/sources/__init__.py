"""File sources and sinks: CSV, JSON, text, binary and Parquet readers, delimited and JSON
writers, and file listings."""
