"""Readers and writers: delimited text, JSON lines, JDBC, catalog tables and folder listings."""
