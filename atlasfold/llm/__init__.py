"""Training-data operators: cleaning, deduplicating, counting, mixing, storing and searching text corpora."""
