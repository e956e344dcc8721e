"""Build event tables from ticket service responses."""
