"""Training data preparation for language models from a large document corpus.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns, regardless of name. The
jobs in :mod:`readingpacks.llm.jobs` apply them to the tables in a data folder. The rest of the library does not
depend on this package.
"""
