"""Readers and writers for trip files, the zone lookup, CSV reports and Parquet tables."""
