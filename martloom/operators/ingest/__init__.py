"""Transform raw exports and API responses into flat, typed tables."""
