"""Preparing text corpora for language-model training: filters, deduplication, scoring and token output.

Every module holds one operator on DataFrames and, at its end, the job that
applies it to the stored tables.  Output columns replace input columns of the
same name; all other columns pass through unchanged.
"""
