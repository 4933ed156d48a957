"""Training-data operators over text documents.

Each module holds one operator: DataFrames in, DataFrames out.  ``jobs`` runs
them over a folder of Parquet tables.  A document table has at least a
``doc_id`` and a ``text`` column; other columns are left alone.
"""
