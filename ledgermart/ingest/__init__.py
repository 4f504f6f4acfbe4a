"""Ingestion of raw responses and dump files into validated, keyed tables."""
