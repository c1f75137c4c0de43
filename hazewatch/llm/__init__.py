"""Preparing text corpora for language-model training: filters, near-duplicate removal, mixing, packing, chat formatting."""
