"""Readers for the review table, raw export lines and per-job extracts, and the writers."""
