"""Scans of the raw store feeds and lake tables, feed parsers and table writers."""
