"""Data sources and sinks: folders, topics and catalog tables."""
