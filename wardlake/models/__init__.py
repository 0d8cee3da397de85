"""Lightweight models trained on a store with aggregations and applied with joins."""
