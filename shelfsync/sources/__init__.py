"""Readers and writers: catalogue tables, MARCXML pages and MARCXML output."""
