"""Prepare language model training data from a table of documents.

Operators take a DataFrame with ``doc_id`` and ``text`` (or ``vec_id`` and ``embedding``) and read
every row and every text in full. Unless an operator's docstring states otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- extra columns are ignored by reports and passed through unchanged by filters, regardless of name.

Nothing else in docferry imports this package.
"""
