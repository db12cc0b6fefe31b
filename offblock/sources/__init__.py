"""Readers and writers for input tables, export files, load files, stores and databases."""
