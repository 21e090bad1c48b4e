"""Batch training, scoring and auditing of hard-threshold linear classifiers on Spark."""
