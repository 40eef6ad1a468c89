"""Preparing text for training language models: filtering, deduplicating,
redacting, formatting, tokenizing and packing documents on Spark."""
