"""Sync catalog tables with folders of product images using Apache Spark."""

__version__ = "0.1.0"
