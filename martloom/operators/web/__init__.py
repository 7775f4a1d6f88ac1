"""Web analytics operators. Any ``events`` argument expects the output of ``flatten_events``."""
