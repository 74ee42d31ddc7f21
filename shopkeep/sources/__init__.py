"""Declared table schemas, table scans and snapshot folders."""
