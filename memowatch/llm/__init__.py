"""Operators that turn a large text corpus into training data. Nothing else in the library depends on them.

*Documents* are rows with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where required. *Pages* have
``page_id``, ``url`` and ``html``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and duplicate rows are counted once per occurrence;
- extra columns are ignored or passed through, and any that share a name with an output column are overwritten;
- empty input produces empty output;
- the input is scanned more than once, so it should be materialized.
"""
