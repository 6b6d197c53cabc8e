"""Operators that turn a text corpus into training data for language models.

Each module implements one operator that takes and returns DataFrames. `reelwise.llm.jobs` applies them
to the tables in a directory. The rest of the library does not depend on this package.
"""
