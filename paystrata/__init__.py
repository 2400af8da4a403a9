"""A bronze, silver and gold pipeline for payments and product orders on open-source Spark."""

__version__ = "0.1.0"
