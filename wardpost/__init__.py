"""Wardpost: intake, queueing, mailing and reporting of hospital account requests on Spark."""

__version__ = "0.1.0"
