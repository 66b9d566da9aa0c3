"""Preparation of language-model training data: one module per operator."""
