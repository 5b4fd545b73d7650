"""LLM training data preparation: document filtering, deduplication, tokenization, sequence packing and search.

Operators read ``doc_id`` and ``text``. Those that add columns overwrite any of the same name and preserve the rest.
"""
