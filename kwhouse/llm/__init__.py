"""Operators that prepare text, link and vector tables for model training."""
