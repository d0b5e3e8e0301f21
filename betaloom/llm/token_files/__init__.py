"""Compact binary files of token ids that training code can read using only numpy.

``encoder`` converts texts to ids with the ``tokenizers`` library, ``layout`` defines the file format, and ``dataset``
writes and reads a whole corpus with Spark.
"""
