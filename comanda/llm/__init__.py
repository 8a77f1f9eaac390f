"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Documents have the columns ``doc_id`` and ``text`` and, where an
operator says so, ``source``; other columns are ignored, whatever their names. :mod:`comanda.llm.queries` applies
the operators to stored tables.
"""
