"""Preparation of text corpora for language-model training: dedup, packing, search, archives and extraction."""
