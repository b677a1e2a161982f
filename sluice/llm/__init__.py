"""Operations for building language-model training data from large tables.

Each module holds one operator that takes and returns DataFrames; ``jobs``
holds the ready-made jobs over the tables of one folder.
"""
