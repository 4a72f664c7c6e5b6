"""Preparing text for language-model training: one module per operation.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds the
ready-made jobs that read their tables from a folder. Nothing else in the
library imports this subpackage.
"""
