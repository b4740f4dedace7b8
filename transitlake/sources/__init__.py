"""Readers of the raw feed and of the stored layers."""
