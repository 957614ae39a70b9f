"""Preparing text for language-model training: filters, deduplication,
tokenising, packing, search and chat formatting as Spark jobs.

Operators take a DataFrame and column names and return a DataFrame. They use
only the columns they are told about, so other columns of any name are
harmless. ``queries`` holds the jobs that read whole tables from a folder.
"""
