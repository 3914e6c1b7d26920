"""Readers and writers for tables, archives, the open-data service and databases."""
