"""Prepare text corpora for language-model training: filtering, deduplication, tokenization, archives and search.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result, regardless of their names. Reports omit them; filters pass them through.
* Reports have one row per input row, so duplicate rows and null ``doc_id`` values are preserved.

See each operator's docstring for further details. Nothing else in the library depends on this package.
"""
