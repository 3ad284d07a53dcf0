"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and the names of its id and text columns, reads
only those, and returns a DataFrame. Jobs over a data folder are in :mod:`cohortlens.llm.jobs`.
"""
