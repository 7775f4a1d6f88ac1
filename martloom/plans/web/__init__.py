"""Jobs that process web events."""
