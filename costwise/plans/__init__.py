"""Composite batch plans: the usage ETL and the CSV load."""
