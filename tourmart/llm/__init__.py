"""Text corpus preparation for language model training.

Each operator is a DataFrame function in its own module; ``jobs`` applies them to a directory of
tables. All operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Text is processed in full, with null as empty.
- Other columns pass through, unless an output column with the same name replaces them.
- Empty input produces empty output.
- Inputs may be scanned more than once, so pass materialized tables rather than expensive plans.
"""
