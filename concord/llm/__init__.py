"""Preparing text corpora for training language models: cleaning, deduplication, scoring and packing."""
