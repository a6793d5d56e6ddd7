"""Readers and writers: files, the table catalog, JDBC databases, spreadsheets."""
