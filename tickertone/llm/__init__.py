"""Operators that turn a raw text corpus into training data for a language model.

Input is a DataFrame with an integer `doc_id` column and a `text` column. Other columns are ignored
or passed through, regardless of name. The rest of the library does not depend on this package.
"""
