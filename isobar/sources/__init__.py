"""Readers for the landing table, the place catalogue and the stored tables."""
