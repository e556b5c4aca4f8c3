"""Operators that prepare text corpora for language-model training: filtering, deduplication, mixing,
packing, archiving, search and scoring of documents, web pages and conversations."""
