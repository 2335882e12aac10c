"""Preparing text corpora for language-model training: quality, near copies, leaks, secrets, tokens and formats."""
