"""Data sources and sinks: the landing folder and the warehouse."""
