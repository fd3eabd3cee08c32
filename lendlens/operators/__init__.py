"""Reusable DataFrame transformations, parameterized by key and measure columns."""
