"""Preparation of training text and vectors: rules, deduplication, mixing, packing, archives."""
