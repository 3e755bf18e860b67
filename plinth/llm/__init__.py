"""Operators that prepare text corpora for language-model training, and the jobs that run them.

Each module holds one operator over DataFrames; ``plinth.llm.queries`` applies them to the
tables of a data folder. Nothing else in the library depends on this subpackage.
"""
