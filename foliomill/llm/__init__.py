"""Prepare text for training language models: filter, deduplicate, decontaminate, count and pack it.

Operators take a ``docs`` DataFrame with an integer ``doc_id`` and a string ``text``. Most scan it more than once,
so it should be materialised. Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Texts are never truncated.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash.
- Rows with the same ID and text are treated as one document and get the same result.
- Other columns pass through unchanged, except that output columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
