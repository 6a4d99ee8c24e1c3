"""Order, revenue and returns analytics for an online shop, built on Spark DataFrames."""

__version__ = "0.1.0"
