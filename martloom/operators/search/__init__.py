"""Operators for the shop's search advertising marts.

The source statistics mix grains: daily campaign rows and keyword totals cover the same clicks, as do all-device and
per-device rows. The marts sum both grains to match the existing dashboards. To avoid double-counting clicks, filter
the statistics to a single grain before passing them in.
"""
