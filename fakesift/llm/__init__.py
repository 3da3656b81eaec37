"""Prepare a text corpus for training language models, from web captures to packed token sequences.

Operators take and return DataFrames, and :mod:`fakesift.llm.queries` applies each to a directory of tables. The rest of
the library does not depend on this package.
"""
