"""Spark jobs and analyses for the check-ins, reviews and tips of local businesses."""

__version__ = "0.1.0"
