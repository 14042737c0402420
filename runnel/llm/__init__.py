"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its general interface, and the job that
applies it to a whole table.
"""
