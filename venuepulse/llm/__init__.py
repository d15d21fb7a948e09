"""Operators that turn a web crawl into training data for language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column. Inputs may contain nulls, duplicate ids and
duplicate rows; each operator documents how it handles them. The rest of the library does not depend on this package.
"""
