"""Tillstar: a multi-currency retail warehouse with ETL, quality checks and reporting on Spark."""

__version__ = "0.2.0"
