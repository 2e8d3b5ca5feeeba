"""Preparing text corpora for language-model training: language, copies, boilerplate, secrets, mixing and packing."""
