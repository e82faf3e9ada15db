"""Preparation of training text for language models: filters, duplicates, mixing, scoring, tokens."""
