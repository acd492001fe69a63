"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and data layout.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Operators that add columns preserve every
input row, including duplicates, and overwrite any input column of the same name.

Nothing else in the library depends on this package. Executors need NumPy, pandas, PyArrow, xxhash and tokenizers.
"""
