"""Preparing text and vectors for language-model training.

Quality classification, line and document de-duplication, secret and licence
scans, tokenizing, packing, sharding and vector search over tables of documents
and embeddings. Each operator takes and returns DataFrames; ``queries`` holds
one function of (spark, folder) for each.
"""
