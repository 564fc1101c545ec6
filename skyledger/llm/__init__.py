"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions:

- Null text is treated as an empty string. A null ``doc_id`` is passed through like any other ID.
- Each row is a separate document, so duplicate rows are counted separately and each produces an output row.
- Extra columns never affect the result, regardless of their names.
- Empty input produces an empty result with the same output schema.
"""
