"""Evaluation of delivered propensity models and training of in-house models with Spark ML."""
