"""Text corpus preprocessing for language-model training: filtering, deduplication, scanning and packing.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. They read only the
columns they specify, so other columns may have any name. Null text is treated as an empty string.
"""
