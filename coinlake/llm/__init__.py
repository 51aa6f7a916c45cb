"""Preparation of training text: shards, filters, duplicates, token counts and packing."""
