"""Deduplicates repeated scrapes into one row per show and tracks each show's change history."""
