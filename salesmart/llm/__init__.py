"""Preparation of language-model training text: scanning, filtering, deduplicating, mixing, packing.

Every operator takes and returns DataFrames and keeps its own module;
``queries`` applies them to the tables of a data folder.
"""
