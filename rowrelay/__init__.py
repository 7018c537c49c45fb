"""Change data capture on Spark: decode change logs, replay them into replicas, and audit both."""

__version__ = "0.1.0"
