"""Larder: ingest, validate and load a grocery chain's feeds into a Spark warehouse, and analyse them."""

__version__ = "0.1.0"
