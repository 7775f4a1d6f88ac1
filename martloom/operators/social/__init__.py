"""Social ad operators. Columns prefixed ``meta_`` come from the ad platform, and ``ga_`` from site analytics."""
