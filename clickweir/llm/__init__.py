"""Text preparation for language model training: filtering, deduplication, archiving, formatting and tokenization."""
