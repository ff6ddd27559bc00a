"""Customer analytics on PySpark: sales and shop reports, profiles, segments, churn, prices and experiments."""

__version__ = "0.1.0"
