"""Preparation of text corpora for language-model training.

Each module holds one operator on ordinary DataFrames; ``jobs`` applies them to
the tables of a folder. Nothing else in the package imports this subpackage.
"""
