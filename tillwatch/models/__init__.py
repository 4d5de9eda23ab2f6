"""Fraud scoring and user segmentation, built on Spark ML."""
