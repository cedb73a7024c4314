"""Keyword, vector and hybrid project search, run as batch jobs over a table of requests."""
