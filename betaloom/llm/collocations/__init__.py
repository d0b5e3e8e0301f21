"""Collocation mining: find the phrases with the strongest word association in each language.

``mining`` runs a best-first search until the top phrases are final, ``counting`` counts phrases in the corpus, and
``sieve`` provides the Bloom filter that tasks use to select which phrases to count.
"""
