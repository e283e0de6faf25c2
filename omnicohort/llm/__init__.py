"""Operators for preparing training text at scale: filters, near-duplicates, tokens, archives.

Each module holds one operator with a general interface over a DataFrame and a query that runs
it over a folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
