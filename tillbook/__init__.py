"""Transform raw retail exports into a validated star schema and reports with Apache Spark."""

__version__ = "0.1.0"
