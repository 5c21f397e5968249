"""Operators that prepare a text corpus for training language models.

They select, deduplicate, decontaminate, label, archive and pack documents. Nothing else in the
library depends on this package.
"""
