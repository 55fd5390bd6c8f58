"""Readers for databases, zone files and catalog tables, and parsers for the three feeds."""
