"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or vectors: language
identification, quality scoring and rules, personal data, licences, exact and
near duplicates, tokenising and packing.  ``queries`` applies them to the
tables of a data folder.
"""
