"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents (or vectors): even
sharding, quality and toxicity scores, removal of repeated lines and of
near-duplicate documents, nearest-neighbour search, tokenising, packing into
fixed windows, fingerprints and secret scans. ``jobs`` applies them to a folder
of tables. Nothing outside this package imports it.
"""
