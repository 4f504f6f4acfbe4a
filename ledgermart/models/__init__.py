"""Staging views, dimensions and facts, built by full refresh or incrementally."""
