"""Readers and writers for source tables, delivered files and data lake datasets."""
