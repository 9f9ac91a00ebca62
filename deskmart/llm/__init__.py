"""Text preprocessing operators for language model training.

Unless documented otherwise, all operators follow these conventions:

- Documents are rows with an integer `doc_id` and a `text`. Null text is treated as empty, and text
  is never truncated.
- Each input row produces one output row, so duplicate rows are preserved and empty input produces
  empty output.
- Extra columns are passed through. An output column overwrites an input column of the same name.
- Among identical texts, the one with the lowest `doc_id` is the canonical copy. A row with a null
  ID is never canonical, and nothing is removed from it.

Nothing else in the library imports this package.
"""
