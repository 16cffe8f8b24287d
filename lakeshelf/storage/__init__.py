"""Tables: catalog tables and views, versioned Parquet snapshots and their layout jobs."""
