"""Readers for the raw sources: landed extracts, CSV files and the transaction topic."""
