"""Reporting marts built from the silver tables."""
