"""Show and event recommendations based on each fan's saved settings."""
