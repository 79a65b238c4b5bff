"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Document tables have ``doc_id`` and ``text`` columns;
embedding tables have ``vec_id`` and ``embedding``. Operators read only the columns they specify.
Those that add a column overwrite any input column of the same name and leave the others unchanged.
"""
