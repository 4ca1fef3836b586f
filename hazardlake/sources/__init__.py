"""Readers of topic records, landed feed files and stored collections."""
