"""Operators for preparing language-model training data: near duplicates, secrets, token files,
web archives, decontamination, toxicity and quality scores, language-model scores and search."""
