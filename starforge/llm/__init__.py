"""Preparation of text for language-model training: cleaning, deduplication, scoring, scans, mixing and formatting.

Every operator takes a DataFrame of texts and returns a DataFrame; the ones
that work text by text (``arrow_text.annotate``) keep all rows in place, the
ones that compare texts shuffle hashes and short strings rather than whole
documents wherever they can.
"""
