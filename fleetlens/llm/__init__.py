"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. :mod:`fleetlens.llm.queries` applies the operators to a
folder of corpus tables.
"""
