"""Readers and writers: feed files, dated layouts, fact tables, catalog loads."""
