"""Sketches, samples and small models for planning and monitoring."""
