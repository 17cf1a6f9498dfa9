"""Refresh, audit and report on contact-centre data with Apache Spark."""

__version__ = "0.1.0"
