"""Readers and writers: tables by name, files, JDBC, raw and curated zones."""
