"""Reports on venues, artists, prices and the quality of captured data."""
