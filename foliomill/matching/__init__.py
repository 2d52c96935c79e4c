"""Fuzzy name matching as an exact, distributed similarity join."""
