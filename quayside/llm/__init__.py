"""Preparation of text corpora for language-model training.

Deduplication, decontamination, quality scoring, personal-data discovery, chat
formatting, tokenization and exact vector search, each as a Spark job over
whole tables.  Nothing else in the library depends on this subpackage.
"""
