"""Cleans, enriches and filters raw show rows from sites whose pages were not stored."""
