"""Operators for preparing language-model training data: text, tokens, vectors and their safety."""
