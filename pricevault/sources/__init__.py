"""Readers: lake documents, provider responses and stored tables."""
