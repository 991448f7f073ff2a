"""LLM training data preparation: filtering, deduplication, search, tokenization and packing."""
