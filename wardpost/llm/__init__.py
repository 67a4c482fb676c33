"""Corpus preprocessing for LLM training: filtering, deduplication, privacy and output.

Unless an operator states otherwise, `documents` is any DataFrame with an integer `doc_id` column
and a `text` column. Nothing else in the library depends on this package.
"""

from wardpost.session import register_pickle_by_value

register_pickle_by_value(__name__)
