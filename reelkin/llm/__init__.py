"""Text preprocessing for language model training: clean, score, scan and pack documents.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and process each text in full.
Unless documented otherwise, they all handle edge cases the same way:

* A null text is treated as empty, and a null ``doc_id`` is treated as a regular id.
* Rows with the same id but different texts are distinct documents.
* Empty input produces an empty result with the usual schema.
* Extra columns, regardless of name, are ignored by reports and passed through by filters.
* A task holds a few megabytes of text in memory at a time, or one document if that is larger.

Nothing else in the library depends on this package.
"""
