"""Training-data preparation: duplicate removal, classifiers, mixing, chat formatting, tokenisation
and vector search over the ``documents``, ``conversations``, ``labels`` and ``embeddings`` tables.

Nothing else in ``postings`` imports this subpackage.
"""
