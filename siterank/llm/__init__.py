"""Operators that turn raw documents, pages and vectors into training data.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters.  ``queries`` applies them to whole tables with production
parameters.  Nothing else in the library imports this subpackage.
"""
