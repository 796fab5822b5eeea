"""Prepare text for training language models: extract, filter, deduplicate, mix, shard, tokenize.

Nothing else in the library depends on this package.
"""
