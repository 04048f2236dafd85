"""Operators that turn raw web pages, documents and conversations into training data.

Each module holds one operator as DataFrame-in, DataFrame-out functions; ``jobs`` applies
them to whole tables. Nothing outside this package imports it.
"""
