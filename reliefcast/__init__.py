"""Monthly relief-kit demand forecasting and allocation on Spark DataFrames."""

__version__ = "0.1.0"
