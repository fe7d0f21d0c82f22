"""Text corpus preparation for language model training: extraction, scoring, deduplication, mixing and tokenisation.

Operators take DataFrames with the column names in :data:`quayside.llm.corpus.SCHEMAS`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Other columns may be null and may have any name. An output column overwrites an input column of the same name.
- Duplicate input rows produce duplicate output rows, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
