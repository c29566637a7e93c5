"""Preparation of text corpora for language-model training.

Every module holds one operation on tables of documents or web pages;
``jobs`` applies them to a folder of tables. Words are runs of characters
other than the six ASCII white-space characters throughout.
"""
