"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator over plain DataFrames: language identification,
n-gram set joins, benchmark decontamination, main-text extraction, toxicity
scores, byte-level BPE, line deduplication, URL filters, quality rules and a
quality classifier. ``jobs`` applies them to a folder of tables.
"""
