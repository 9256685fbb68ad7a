"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame. Texts are always
read whole; a null text counts as empty.
"""
