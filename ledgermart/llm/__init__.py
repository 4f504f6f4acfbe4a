"""Prepare text corpora for language model training: scoring, filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. A *word* is a run of characters other than ASCII
whitespace. When an operator passes its input columns through, any column it adds overwrites an existing column of
the same name, and all other columns are unchanged.
"""
