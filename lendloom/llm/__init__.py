"""Text corpus preparation for language-model training: deduplication, filtering, scoring, mixing and packing.

This subpackage builds on the library's general operators. Nothing else in the library depends on it.
"""
