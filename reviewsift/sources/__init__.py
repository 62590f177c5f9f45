"""Readers and writers for tables, CSV files, JSON dumps and the review topic."""
