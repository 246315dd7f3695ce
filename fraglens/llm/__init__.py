"""Operators that prepare training data for language models: filtering, deduplication, mixing, tokens, archives, search."""
