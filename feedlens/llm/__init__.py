"""Preparation of language-model training text: language, duplicates, licences,
quality, toxicity, token counts, source mixing and packing into sequences.

Operators take and return DataFrames. They read the columns they are told to
and ignore all others; rows with nulls get the result each docstring states.
"""
