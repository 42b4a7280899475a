"""Cash demand forecasting and replenishment planning for a fleet of cash machines (ATMs), on Apache Spark."""

__version__ = "0.1.0"
