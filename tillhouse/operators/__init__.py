"""Reusable DataFrame transformations that tolerate data skew."""
