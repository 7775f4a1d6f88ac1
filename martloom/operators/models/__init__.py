"""ML models. Each has a feature table, a training function and a scoring function that uses the stored model."""
