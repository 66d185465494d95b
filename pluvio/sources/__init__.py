"""Readers and writers: source tables, landed JSON Lines, archives and tables."""
