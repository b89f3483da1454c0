"""Readers and writers for tables and the file formats models are fed from."""
