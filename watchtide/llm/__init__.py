"""Text corpus preprocessing for language model training. The rest of the library does not import this.

Every operator reads its input through ``corpus.deduplicate_by_id``, so all share these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Rows with a null id are dropped, since no result could reference them.
- Rows are deduplicated by id, keeping the one with the lexicographically greatest text.
- Extra columns never affect an operator, regardless of their names.
- Texts are never split. A task holds a few megabytes of text at a time, or a single larger text.
"""
