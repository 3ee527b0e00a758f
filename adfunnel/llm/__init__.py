"""Training-data preparation: text scoring, deduplication, archives and packing."""
