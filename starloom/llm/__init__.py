"""Text corpus preparation for language model training: profiling, filtering, deduplication, tokenization and packing."""
