"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

Nothing else in the library imports this package. Its operators take a DataFrame with ``doc_id``
and ``text``. They select only the columns they need, so extra columns never cause name collisions.
"""
