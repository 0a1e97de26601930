"""Prepare web pages, text corpora, conversations and embeddings for language-model training.

Spark handles partitioning and shuffling, and NumPy processes bounded batches within each task. Text
operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``; conversation operators read ``conv_id``, ``turn``, ``role`` and ``text``. Nothing
else in the library depends on this package.
"""
