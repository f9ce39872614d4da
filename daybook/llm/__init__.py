"""Operators for preparing language-model training data: deduplication,
classification, scoring, mixing, packing, archives and vector search."""
