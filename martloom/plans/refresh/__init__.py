"""Entry points that rebuild or export many tables in one run."""
