"""Operators that prepare text corpora for training: search, cleaning, packing and storage."""
