"""Set-at-a-time grocery recommendation and A/B analytics on Spark DataFrames."""

__version__ = "0.1.0"
