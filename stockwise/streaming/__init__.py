"""Streaming versions of the per-SKU features."""
