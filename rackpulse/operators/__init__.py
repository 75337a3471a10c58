"""Reusable DataFrame transformations that scale to skewed keys and long histories."""
