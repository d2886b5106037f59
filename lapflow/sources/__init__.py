"""Readers for race exports and writers for the derived tables, models and reports."""
