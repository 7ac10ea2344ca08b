"""Operators that prepare text and vector tables for language-model training."""
