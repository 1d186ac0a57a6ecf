"""Corpus preparation for language-model training: tokens, packing, sharding,
deduplication, filtering and mixing of text documents."""
