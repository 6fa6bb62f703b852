"""Exact summaries of progress, backlog and volume."""
