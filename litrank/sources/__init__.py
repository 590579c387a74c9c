"""Readers for feeds and citation files, and table storage."""
