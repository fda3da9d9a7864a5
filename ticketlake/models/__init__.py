"""Predictions, recommendations and text mining on tickets."""
