"""Readers and writers for CSV deliveries, databases, message logs and stored tables."""
