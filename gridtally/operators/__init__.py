"""Reusable DataFrame operations that are robust to data skew from hot keys."""
