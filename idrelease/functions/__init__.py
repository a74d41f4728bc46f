"""Column functions: keyed pseudonyms and tolerant per-value generators."""
