"""Operators over large text corpora: archives, languages, duplicates, tokens, packing, scoring.

Every operator takes and returns Spark DataFrames. A ``documents`` table has a unique
``doc_id`` and a ``text``; further columns are carried along or ignored as each operator
states. Nothing outside this package imports it.
"""
