"""End-to-end jobs that turn captures into exported lists of shows and events."""
