"""Operators for building language-model training corpora.

Each module holds one operator with its own general interface;
``queries`` applies them to the ``documents`` and ``pages`` tables.
"""
