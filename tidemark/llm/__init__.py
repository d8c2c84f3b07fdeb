"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of one input folder.
"""
