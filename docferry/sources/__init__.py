"""Data sources and sinks: file sources, object stores and state tables."""
