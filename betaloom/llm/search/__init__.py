"""Ranked lexical search with integer BM25 scores.

``index`` partitions the corpus into shards and searches them with Spark. Each shard's term-document matrix is stored
as a ``treap``, which ``descent`` traverses to find the top-k documents for a batch of queries.
"""
