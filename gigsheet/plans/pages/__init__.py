"""Parses captured HTML pages into show records."""
