"""Text corpus preprocessing for training: cleaning, deduplication, redaction, counting and packing."""
