"""Preparation of text corpora for training language models.

Operators over tables of documents and web pages: counting, filtering,
deduplicating and mixing.  Each takes and returns DataFrames; the jobs in
:mod:`loanbook.llm.jobs` apply them to whole tables.
"""
