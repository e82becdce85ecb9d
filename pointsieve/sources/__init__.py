"""Readers, writers and the state tables that jobs persist between runs."""
