"""General-purpose table operations that stay distributed under heavy key skew."""
