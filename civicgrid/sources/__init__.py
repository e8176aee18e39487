"""Readers and writers for the input tables, exchange formats and stored outputs."""
