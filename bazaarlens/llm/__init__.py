"""Preparation of text corpora for language-model training.

Each module holds one operator as a DataFrame-to-DataFrame function;
``queries`` applies them to the tables of a folder.
"""
