"""Preparation of language-model training data: cleaning, de-duplication, tokens, packing, search.

Each module holds one operator on DataFrames and the job of ``(spark, base_dir)`` that
applies it to a whole table. Nothing else in the library imports this package.
"""
