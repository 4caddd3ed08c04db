"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- other columns are ignored, regardless of their names;
- null text is treated as an empty string, and text is never truncated;
- every input row is a document and produces one output row, even if its id is null or duplicated. Results include
  ``row_key`` (see ``documents.row_key``), a join key back to the input that also works in those cases;
- empty input produces empty output.
"""
