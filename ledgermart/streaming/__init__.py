"""Structured Streaming jobs. Each run processes newly landed data, checkpoints its progress and stops."""
