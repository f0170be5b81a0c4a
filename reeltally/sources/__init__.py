"""Readers and writers: delimited text, JSON exports, the table store and external systems."""
