"""Operators that turn a raw document collection into language-model training data.

Every operator takes DataFrames and returns DataFrames.  Documents have a
``doc_id`` and a ``text``; words are runs of bytes other than the six ASCII
white-space characters (space, tab, line feed, vertical tab, form feed,
carriage return), and a null text counts as an empty one.
"""
