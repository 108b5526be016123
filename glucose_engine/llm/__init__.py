"""Preparing text corpora for language-model training: filtering, duplicates, tokens, shards."""
