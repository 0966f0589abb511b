"""LLM training data preparation: cleaning, deduplication, mixing, tokenisation and sequence packing.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns; some operators also need ``lang`` or ``source``.
Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- ``doc_id`` may be null or non-unique. Rows with the same id and text are duplicate rows of one document.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. An added column overwrites any existing column of the same name.

No other part of the library imports this package.
"""
