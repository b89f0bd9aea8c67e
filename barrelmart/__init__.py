"""Spark data marts, quality checks and analyses for crude production, pump prices and Brent."""

__version__ = "0.1.0"
