"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing, archiving.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of
tables. Nothing else in the library depends on this subpackage.
"""
