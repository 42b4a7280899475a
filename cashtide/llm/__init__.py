"""Operators that turn a table of documents into training data for a language model.

Each row is one document, with an integer ``doc_id`` and a ``text``. Every operator treats null text as an empty string
and returns an empty result for empty input. An output column overwrites any input column of the same name.
Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""
