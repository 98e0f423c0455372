"""Preparation of text corpora for training language models, on whole tables of documents and web pages."""
