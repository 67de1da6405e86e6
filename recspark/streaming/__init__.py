"""Structured Streaming forms of the append-only feeds: landing, de-duplication, running counts, upserts."""
