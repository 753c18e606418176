"""Readers: landed tables, file topics, text files, JDBC tables, queued datasets."""
