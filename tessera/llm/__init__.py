"""Operators for preparing text corpora to train language models on.

Each module holds one operator over a documents table and the query that applies
it to a folder of tables. Nothing outside this subpackage imports it.
"""
