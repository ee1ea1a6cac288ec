"""Operators that prepare text for training language models: duplicates, quality, packing, archives."""
