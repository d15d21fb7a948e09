"""Analyses implemented as functions that take DataFrames and return a DataFrame.

Each accepts either raw datasets, with lists as delimited strings, or cleaned datasets, with arrays.
"""
