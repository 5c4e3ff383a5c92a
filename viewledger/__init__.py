"""Crawl, load, audit and report on view statistics of photo-sharing accounts with Spark."""

__version__ = "0.1.0"
