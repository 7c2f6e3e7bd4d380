"""Preparation of text corpora for model training: deduplication, filters, token counts and shards.

Each module holds one operator on DataFrames; ``queries`` applies them to stored tables.
"""
