"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- There is one result per input row, even if ``doc_id`` is null or duplicated. Identical rows get identical results.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of name. Reports omit them, and functions
  that filter or rewrite documents pass them through unchanged.

``queries`` applies each operator to the tables in a data directory. Nothing else in the library depends
on this package.
"""
