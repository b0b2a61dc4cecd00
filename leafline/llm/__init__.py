"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in leafline depends on this subpackage. See ``README.md`` in this directory for each operator.
"""
