"""Lookup tables and graph analyses built from artist service responses."""
