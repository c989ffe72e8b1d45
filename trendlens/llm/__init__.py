"""Preparation of text corpora for model training: cleaning, deduplication, mixing, tokenising, search."""
