"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these rules:

- Null text is treated as an empty string, unless documented otherwise.
- A document is identified by its id and text. Null ids are valid, and rows with the same id but different
  text are separate documents. Results distinguish them by ``text_hash``.
- Other columns are ignored regardless of their names. Filters pass them through unchanged.
- Text is never truncated, and empty input produces an empty result.
"""
