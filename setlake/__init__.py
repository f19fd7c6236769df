"""Lakehouse jobs for a data warehouse of toy brick sets and their owners, built on vanilla PySpark."""
