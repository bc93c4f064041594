"""Preparing text for language-model training: cleaning, deduplication, mixing, sharding and encoding.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to a folder of tables.
"""
