"""Data sources and sinks: topics, input tables and persisted results."""
