"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and storage.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns, regardless of name, are
ignored by reports and passed through by filters. Null text is treated as empty, rows with a null id are excluded, and
empty input produces an empty result. Each operator documents how it handles ties and duplicate rows.
"""
