"""Readers and writers: tables, text feeds, files, payload columns, JDBC, catalog."""
