"""Preparation of language-model training data: deduplication, filtering,
extraction, search, counting and mixing over document tables."""
