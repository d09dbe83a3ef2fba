"""Operators that turn crawled pages and text documents into language-model training data."""
