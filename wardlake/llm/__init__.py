"""Prepare training data for language models: extract, score, filter, deduplicate, mask and mix text."""
