"""Operators that clean, select and mix text corpora for training data."""
