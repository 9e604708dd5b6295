"""Training data preparation for language models: filtering, deduplication, search, repair, tokenization and packing.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Operators that add columns preserve every input row, including duplicates and rows with nulls. An input column with
  the same name as an added column is overwritten; all others pass through.
- Operators that relate documents by id read only the columns they name. They drop rows with a null id and deduplicate
  by id, keeping the lexicographically greatest text.
"""
