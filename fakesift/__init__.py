"""Detect counterfeit marketplace listings with PySpark, from raw exports and photos to predictions."""

__version__ = "0.1.0"
