"""Text preprocessing for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Reporting operators
return one row per input row and ignore all other columns; operators that filter or repeat documents
return the input columns unchanged. In both cases, input column names cannot collide with
intermediate columns. Null text is treated as an empty string, and empty input yields empty output.
"""
