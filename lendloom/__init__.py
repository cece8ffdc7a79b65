"""Retail-lending analytics on Spark: offers, scores, collections, credit quality and deposits."""

__version__ = "0.1.0"
