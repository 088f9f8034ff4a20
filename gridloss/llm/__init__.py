"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Nothing else in :mod:`gridloss` imports
this package.
"""
