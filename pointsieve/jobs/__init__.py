"""Batch jobs that validate their parameters, run operators and write the results."""
