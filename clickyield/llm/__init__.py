"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- an operator returns one row per input row, including duplicates and rows with a null id;
- null text is treated as empty, and text is never truncated;
- an empty input produces an empty result with the usual schema;
- extra columns are ignored, so their names cannot collide. Filters pass them through unchanged.
"""
