"""Spark-native retail sales preparation and demand-forecast backtesting.

The library cleans daily sales lines, rolls them up into a zero-filled
item-by-shop monthly panel, attaches product and shop attributes, and
backtests boosted-tree forecasts over sliding time windows.
Every step is a DataFrame transformation or a Spark job; see README.md.
"""

__all__ = ["schemas"]
