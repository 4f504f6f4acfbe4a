"""Tests for the corpus operators. All texts and URLs, including the junk content, are synthetic test data."""
