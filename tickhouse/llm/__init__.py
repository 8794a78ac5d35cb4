"""Preparing text for language-model training: deduplication, filtering, scoring and encoding."""
