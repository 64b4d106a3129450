"""Operators that turn raw web pages and documents into language-model training data.

Every operator takes DataFrames and column names and returns a DataFrame. ``jobs`` applies
each of them to the tables of a source folder.
"""
