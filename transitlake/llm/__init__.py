"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (or pages): quality
rules, near-duplicate groups, decontamination, mixing, sharding, token counts,
web archives, language-model scores, toxicity, removal of repeated passages and word
sequences, shared beginnings of conversations and links between tokenizers.
"""
