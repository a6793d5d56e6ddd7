"""Operators that prepare text for language-model training: identification,
filtering, deduplication, tokenization and packing of document tables."""
