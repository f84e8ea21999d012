"""Operations of a training-data pipeline over large document tables.

Each module holds one operation with its own interface; ``queries`` applies
them to a folder of tables. ``documents`` have the columns ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; operations read only the
columns they need and accept any others beside them.
"""
