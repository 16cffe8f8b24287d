"""Ready-to-run jobs over the bookstore tables.  Each takes a session and the folder holding the
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame; jobs that store
tables write them below the session's scratch root and return the stored rows."""
