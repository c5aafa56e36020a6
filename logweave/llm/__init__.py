"""Preparation of text corpora: cleaning, de-duplication, filtering, mixing and sharding."""
