"""Preparing text corpora for language-model training.

Filters, deduplication, extraction, tokenisation and search over tables of
documents, pages and embeddings. Every operator takes and returns DataFrames
and works on whole texts; :mod:`tidewater.llm.queries` applies them to a folder
of tables.
"""
