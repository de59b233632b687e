"""Starloom: load, validate and analyse review site data dumps with Apache Spark."""

__version__ = "0.1.0"
