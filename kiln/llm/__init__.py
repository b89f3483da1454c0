"""Preparing text corpora for language-model training: filtering, de-duplication,
decontamination, redaction, formatting and tokenizing. Nothing outside this package uses it."""
