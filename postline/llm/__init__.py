"""Operators for preparing training corpora: search, de-duplication, filtering, tokenising."""
