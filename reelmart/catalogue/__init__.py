"""The film catalogue: listings with casts, searchable text and the editorial change feed."""
