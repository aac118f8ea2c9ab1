"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and scoring."""
