"""Preparing text for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``)
or of web pages; ``jobs`` applies them to stored tables. They share a few
rules: whole texts are read, never prefixes; a null text counts as empty; a
row without an id has no result; columns that an operation does not need are
ignored, whatever their names.
"""
