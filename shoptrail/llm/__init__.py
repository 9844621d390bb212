"""Text corpus preparation for language-model training: filtering, deduplication, scoring, packing and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Each input row produces one output row, even with duplicate rows, duplicate ids or null ids. Empty input
  produces empty output.
- Null text is treated as an empty string. Texts are never truncated.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
