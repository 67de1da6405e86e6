"""Operators for preparing text and vector corpora for model training."""
