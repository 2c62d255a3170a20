"""Readers for delivered CSV and JSON Lines files and for a folder of Parquet tables."""
