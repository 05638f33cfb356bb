"""Preparation of text corpora for language-model training: filters, scores, tokens."""
