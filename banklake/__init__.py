"""A retail bank's lakehouse on PySpark: cleansing jobs, customer views, marts and reports."""

__version__ = "0.2.0"
