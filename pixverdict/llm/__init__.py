"""Operators that turn raw pages and documents into a training corpus for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``. All operators follow these
conventions, and each documents any additional behaviour:

- Texts are never truncated, regardless of length. Null text is treated as empty.
- IDs may be null or duplicated. Each row is evaluated on its own text and produces its own report row.
- Reports contain only their documented columns. Filters preserve all input columns. Extra columns therefore never
  cause name collisions.
- Empty input produces an empty result with the usual schema.
- Intermediate results are stored in ``spark.checkpoint.dir``, so losing an executor only reruns that executor's tasks.
"""
