"""Order and delivery analytics for online marketplaces, on Apache Spark."""

__version__ = "0.1.0"
