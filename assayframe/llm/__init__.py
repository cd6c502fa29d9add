"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, packing, sharding, archives and chat formatting."""
