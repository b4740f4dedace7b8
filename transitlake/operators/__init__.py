"""Lazy DataFrame operators; none of them triggers a Spark action."""
