"""Preparing text corpora for language-model training, one operator per module."""
