"""Structured Streaming jobs: continuous landing, Silver upkeep and live Gold."""
