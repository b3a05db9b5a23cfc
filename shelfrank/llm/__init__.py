"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

* Filtering and scoring: ``url_rules``, ``toxicity``, ``lm_scoring``.
* Deduplication: ``exact_dedup``, ``jaccard_join``, ``vector_dedup``.
* Dataset assembly and storage: ``mixing``, ``packing``, ``resharding``, ``warc``.
* ``queries`` runs each of these against a directory of input tables.

Each document is a row with an integer ``doc_id`` and a ``text`` column.
"""
