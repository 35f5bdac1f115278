"""Readers for the feeds and tables, writers for sinks, JDBC access."""
