"""Readers and writers of the O&D tables."""
