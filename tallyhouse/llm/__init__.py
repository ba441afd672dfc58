"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Operators add result columns to their
input, overwriting columns with the same name. All other columns pass through unchanged.
"""
