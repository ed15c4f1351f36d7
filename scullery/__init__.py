"""Transform raw restaurant inspection snapshots into a validated star schema and reports with Spark."""

__version__ = "0.1.0"
