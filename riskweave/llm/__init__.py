"""Preparing text corpora for language-model training.

Every module holds one operator over DataFrames of documents or conversations;
``jobs`` runs them over a folder of raw tables.
"""
