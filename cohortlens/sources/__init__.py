"""Readers for the upload catalog, loaded export lines and raw CSV export files."""
