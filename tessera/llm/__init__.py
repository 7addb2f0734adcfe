"""Preparation of text and vector collections for training language models.

Each module is one operator with its own interface; ``queries`` applies them
to the tables of a data folder.
"""
