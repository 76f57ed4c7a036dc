"""Turn a crawl into training data for language models.

The operators extract, score, deduplicate, search, tokenize and pack whole corpora. Most take a
DataFrame with ``doc_id`` and ``text`` columns and handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Rows with a null id are ignored.
- Rows are deduplicated by id, keeping the row with the greatest text.
- Other columns are never read. Operators that pass them through overwrite any that share a name
  with an output column.
- Empty input produces an empty result with the usual schema.
"""
