"""Operators that prepare a text corpus for training language models.

Each module holds one operator on a table of documents (an id column and a
text column; other columns are ignored); ``jobs`` runs them over stored tables.
Texts, links and counts that grow with the corpus stay distributed. Broadcasts
have a size set by a parameter, with two exceptions: the n-gram filter, which
grows with the number of distinct n-grams and is sent and read in bounded parts,
and the language trees, which grow with the number of languages.
"""
