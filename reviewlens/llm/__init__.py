"""Preparing a text corpus for language-model training: scoring, de-duplication,
decontamination, filtering, mixing and sharding of documents."""
