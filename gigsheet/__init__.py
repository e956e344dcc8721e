"""Transform scraped venue pages and API responses into clean, enriched tables of live shows."""

__version__ = "0.1.0"
