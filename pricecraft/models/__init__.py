"""Demand models: pooled MLlib models, Gram-based linear models, per-series fits."""
