"""Readers for the landed tables, always with a declared schema."""
