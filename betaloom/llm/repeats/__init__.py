"""Exact substring deduplication: removes text seen in earlier documents, using suffix arrays (Lee et al. 2022).

``removal`` is the Spark job. ``anchors`` splits the corpus into segments so that identical substrings go to the same
shard, ``shards`` finds the repeats within a shard, and ``induced_sort`` builds its suffix array, using the disk-backed
structures in ``spill`` to bound memory use.
"""
