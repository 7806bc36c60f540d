"""Corpus preparation for language-model training: tokens, text quality, duplicates, search."""
