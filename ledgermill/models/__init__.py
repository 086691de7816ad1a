"""Scoring and prediction models, with feature engineering and training on Spark."""
