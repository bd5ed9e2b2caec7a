"""Operators that turn raw text into training data for language models.

All operators follow these conventions unless documented otherwise:

- Null text is treated as an empty string, and null IDs are passed through like any other value.
- Duplicate rows are preserved, and each gets its own result.
- Operators that add columns preserve the input columns. An input column with the same name as an output column is
  overwritten, as with `withColumn`; no other names are reserved.
- Empty input produces an empty result with the usual schema.
"""
