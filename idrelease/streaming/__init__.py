"""Release lists kept current with Structured Streaming."""
