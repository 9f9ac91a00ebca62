"""Data sources and sinks: the warehouse, landing folders, topics and databases."""
