"""Sales cleaning, stock consumption and reorder suggestions for restaurant groups, built on PySpark."""

__version__ = "0.1.0"
