"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. They share the following
conventions; see each operator's docstring for its specific behavior.

- Reports return one row per input row, including duplicate rows and null or duplicate ids.
- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Extra columns may have any name. Reports drop them and filters pass them through unchanged.
"""
