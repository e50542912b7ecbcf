"""Corpus preprocessing for language model training. The rest of the library does not depend on it.

Each operator is a module of DataFrame transformations, and ``queries`` applies each one to a
directory of tables. Documents have ``doc_id`` and ``text`` columns; some operators also read
``lang`` or ``source``. Words are delimited by ASCII whitespace.
"""
