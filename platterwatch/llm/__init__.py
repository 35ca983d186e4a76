"""Text corpus preparation for language model training: filtering, deduplication, packing and formatting.

Document operators read only the ``doc_id`` and ``text`` columns, so extra input columns never collide with their
output. Null text is treated as an empty string, and rows with a null id are skipped.
"""
