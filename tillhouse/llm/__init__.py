"""Text preprocessing for LLM training: extraction, filtering, deduplication, formatting and tokenization.

Per-document operators are column expressions, so they need no shuffle and never affect other columns,
regardless of their names. Cross-document operators take and return DataFrames.
"""
