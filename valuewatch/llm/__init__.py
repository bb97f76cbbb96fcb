"""Operators for preparing language model training data from a large document corpus.

    dedup      deduplication of exact and near-duplicate documents, repeated byte strings and near-duplicate passages
    filters    URL, toxicity and benchmark contamination filtering
    selection  language model scoring and domain mixing to target weights
    output     token ids written to compressed files
    jobs       entry points that run each operator on the tables in a data directory

Operators read only the `doc_id` and `text` columns of their documents, so additional columns may have any name. Unless
documented otherwise, null and duplicate ids are handled as in `common.documents.deduplicate_by_doc_id`. Nothing else in
the library imports this package.
"""
