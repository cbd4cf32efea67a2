"""Training-data operators: deduplication, mixing, scoring, tokenizing and search over text corpora."""
