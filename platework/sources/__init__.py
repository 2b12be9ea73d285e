"""Readers and writers for tables, directories of files, CSV files and databases."""
