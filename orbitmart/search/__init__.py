"""Full-text search over DataFrames of documents with ``id`` and ``text`` columns."""
