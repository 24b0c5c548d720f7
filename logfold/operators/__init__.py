"""Relational building blocks: counts, top-k, numbering, range joins, keyed tables."""
