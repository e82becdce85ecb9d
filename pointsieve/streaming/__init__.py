"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a ``folder`` for its checkpoint and state tables, runs
until the source is exhausted or as configured by ``StreamOptions``, and returns its stored result.
Calling it again with the same folder resumes the job without losing or duplicating rows.
"""
