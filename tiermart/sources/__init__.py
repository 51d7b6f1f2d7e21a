"""Readers for CSV deliveries, versioned raw tables and the load history."""
