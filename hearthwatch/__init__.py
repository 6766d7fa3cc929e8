"""Sensor alarms and care analytics for older people who live alone, on Apache Spark."""

__version__ = "0.2.0"
