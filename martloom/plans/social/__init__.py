"""Jobs that process the shop's social-ad data."""
