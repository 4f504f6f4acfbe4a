"""Data tests, source monitoring and reconciliations."""
