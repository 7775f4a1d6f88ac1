"""Jobs that process the shop's search-ad data."""
