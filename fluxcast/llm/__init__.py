"""Operators that prepare text corpora for language-model training: mixing, filtering,
deduplication, masking, classification, token counts and packing, all as Spark jobs."""
