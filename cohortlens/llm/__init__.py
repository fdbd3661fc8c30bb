"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over Spark DataFrames; ``queries``
applies them to whole tables. Nothing else in the library depends on this
subpackage.
"""
