"""Operators that turn raw documents and conversations into training data.

Each module holds one operator with its own interface; ``queries`` applies them to whole tables.
"""
