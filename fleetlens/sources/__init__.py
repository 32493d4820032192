"""Readers for the server's tables: snapshots, the live database and console exports."""
