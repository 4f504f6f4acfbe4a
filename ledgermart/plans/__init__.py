"""End-to-end batch jobs for a scheduler to call. Each is safe to rerun after an interruption."""
