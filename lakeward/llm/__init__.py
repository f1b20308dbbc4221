"""Operators that prepare a text corpus for training language models.

A document DataFrame has ``doc_id`` and ``text`` columns. Operators that return documents preserve
any other columns, but overwrite those that share a name with an output column.
"""
