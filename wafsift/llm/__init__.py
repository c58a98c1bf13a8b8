"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer `doc_id` column and a `text` column. Unless its
docstring says otherwise:

- null text is treated as empty, and invalid UTF-8 as U+FFFD;
- texts of any length are processed without truncation;
- `doc_id` may be null or duplicated, and every input row gets its own result;
- other columns are ignored regardless of name, or passed through unchanged by the functions
  that filter or rewrite documents;
- empty input produces an empty result with the usual schema.
"""
