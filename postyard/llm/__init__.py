"""Operators that prepare text corpora for language-model training: tokenizing and
packing, de-duplication, decontamination, secret scans, quality scoring, extraction and
sharding. Each module holds one operator and the named query that applies it."""
