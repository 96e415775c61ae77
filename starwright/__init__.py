"""Build and maintain a multi-channel sales warehouse with PySpark."""

__version__ = "0.1.0"
