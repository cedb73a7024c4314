"""Readers and writers for CSV files, stored tables, landing folders and the SQL warehouse."""
