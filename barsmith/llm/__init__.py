"""Preparation of text corpora for language-model training.

Operators clean, de-duplicate, score, encode and pack whole document tables.
Each module holds one operator with its own general interface;
``barsmith.llm.queries`` applies them to the tables of a data folder.
"""
