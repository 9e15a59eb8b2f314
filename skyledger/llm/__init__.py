"""Operators for preparing text corpora: filtering, deduplication, search, mixing and packing.

Nothing else in the package imports this subpackage.
"""
