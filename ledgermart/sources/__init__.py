"""Readers and writers for landed files, dumps, the coin list, warehouse tables and databases."""
