"""Preparation of language-model training data: cleaning, de-duplication, packing and formatting."""
