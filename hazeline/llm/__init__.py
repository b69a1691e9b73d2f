"""Operators that prepare text corpora for language-model training: extract, filter, deduplicate, mix and pack.

This package uses the library's shared helpers; nothing else in the library depends on it.
"""
