"""lakeshelf: batch and incremental ELT for a bookstore lake on stock Apache Spark.

Subpackages:

* ``sources``   - file readers (CSV, JSON, text, binary), file sinks and file listings.
* ``storage``   - catalog tables and views, versioned Parquet snapshot tables, layout jobs
                  (compaction, clustering, expiry, clones).
* ``operators`` - row-level changes (update, delete, merge), data-quality rules, reshaping
                  (explode, joins, pivots, set operations) and a size-checked lookup join.
* ``functions`` - column functions: JSON profile fields, email helpers, array functions.
* ``plans``     - the batch order jobs (daily books per customer, per-country summaries).
* ``streaming`` - checkpointed file ingestion, the bronze/silver/gold order streams, stored
                  bucketed lookups for stream-static joins and a declared pipeline of
                  streaming and recomputed datasets.
* ``jobs``      - ready-to-run jobs over the bookstore tables, each ``(spark, folder)``.
"""

__version__ = "0.1.0"
