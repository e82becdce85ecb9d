"""Shared SQL expressions and small NumPy helpers that run on executors."""
