"""Operators for preparing text corpora: deduplication, filtering, extraction, mixing and packing."""
