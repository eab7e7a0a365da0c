"""Relational jobs over the marketplace tables."""
