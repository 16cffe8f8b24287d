"""DataFrame operators: row-level changes, data-quality rules, reshaping and lookup joins."""
