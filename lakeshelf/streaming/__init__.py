"""Incremental processing with Structured Streaming: checkpointed file ingestion, the
bronze/silver/gold order hops, complete-mode aggregate tables and a declared pipeline."""
