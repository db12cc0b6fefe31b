"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these conventions:

- Every row is a document. Null or duplicate `doc_id` values are passed through, and duplicate
  rows are treated like any other duplicate documents.
- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. An output column replaces an input column of the same name.
- A word is a sequence of characters other than ASCII whitespace, unless an operator says otherwise.
"""
