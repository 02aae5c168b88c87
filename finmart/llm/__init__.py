"""Operators that turn raw documents into training data for language models.

Each module holds one operator with its general interface and the job that applies it to the
tables of a source folder. The rest of the library does not use this package.
"""
