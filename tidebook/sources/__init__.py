"""Typed readers and writers for the marketplace tables and logs."""
