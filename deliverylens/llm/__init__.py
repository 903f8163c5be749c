"""Operators that prepare web text for language-model training.

Each module holds one operator with its own interface; :mod:`.queries` applies
them to the ``documents`` and ``pages`` tables.  Nothing else in the library
depends on this subpackage.
"""
