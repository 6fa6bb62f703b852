"""Batch jobs that apply operators to stored state and write the result."""
