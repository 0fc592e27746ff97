"""Operators that prepare text for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function plus a ``*_job`` that
applies it to the landed tables.  Nothing outside this package imports it.
"""
