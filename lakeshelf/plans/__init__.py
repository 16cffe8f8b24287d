"""Batch jobs over the order data: silver rows, daily books per customer, country summaries."""
