"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Document tables have an integer `doc_id` and a `text` column; vector tables have an integer `vec_id` and an `embedding`.
Nothing else in the library depends on this package.
"""
