"""Turn a table of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text`. Unless documented otherwise, all
operators in this package handle edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
* Text is never truncated. A task's memory usage is proportional to its longest text.
* Operators that add columns preserve all rows and all other columns, and produce identical values for
  duplicate rows. An existing column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""
