"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator, and ``jobs`` applies them to the tables in a directory. The rest of the
library does not depend on this package. See README.md in this directory for usage.
"""
