"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, it preserves all input rows (including duplicates) and columns, and appends its result columns. A result
column replaces an input column of the same name; no other name collisions are possible. Empty input produces an
empty result with the usual schema. Texts are never truncated.

Nothing else in the library imports this package.
"""
