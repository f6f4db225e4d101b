"""Operators for preparing training text: deduplication, filtering, tokenizing and mixing."""
