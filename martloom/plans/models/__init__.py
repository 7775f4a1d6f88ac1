"""Jobs that train and apply models."""
