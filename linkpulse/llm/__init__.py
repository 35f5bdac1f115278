"""Operators for building language-model training data from text tables."""
