"""Operations for preparing language-model training text on Spark.

Quality rules, exact and near-duplicate removal, source mixing, sharding,
tokenizing, license scans and document fingerprints. Every operation takes
and returns DataFrames; ``jobs`` holds whole jobs over a data folder.
"""
