"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operation over whole tables of documents, pages, vectors
or conversations; ``jobs`` applies them with production parameters.
"""
