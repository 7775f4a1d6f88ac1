"""Jobs that analyze third-party ads."""
