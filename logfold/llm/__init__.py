"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the thin query that applies it to the
``documents`` or ``conversations`` table.  Nothing outside this subpackage
imports it.
"""
