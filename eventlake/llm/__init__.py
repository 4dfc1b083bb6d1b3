"""Operators for preparing training text: deduplication, language, quality, safety, extraction, encoding.

Operators take DataFrames and column names, leave other columns alone, and
return DataFrames or column expressions.  ``queries`` holds thin reports
over a folder of tables.
"""
