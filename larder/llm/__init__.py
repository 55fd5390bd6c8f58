"""Operators that turn a large document corpus into training data for language models.

Document operators read the ``text`` column and, where order or identity matters, ``doc_id``. Unless documented
otherwise:

- each input row produces one output row, including duplicates, and empty input produces an empty result;
- null text is treated as an empty string, and text is never truncated;
- other columns pass through unchanged, except that an output column replaces an input column of the same name.
"""
