"""Text preparation for language-model training corpora.

Each module holds one operator over a table of documents, pages, conversations
or vectors.  Nothing else in the library imports this package.
"""
