"""Preparation of text corpora for language-model training: extraction, filtering, deduplication, mixing and packing."""
