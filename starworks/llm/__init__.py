"""Text preprocessing for LLM training: scoring, filtering, deduplication and tokenization.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``. Unless its docstring says
otherwise, these rules apply:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
- Texts are processed in full, without truncation.
- Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the expected schema.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
"""
