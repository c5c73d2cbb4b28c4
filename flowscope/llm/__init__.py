"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages):
quality and toxicity scoring, near-duplicate removal, benchmark
decontamination, personal-data detection, tokenization, token files,
language-model scoring, line-frequency cleaning and URL filtering.
:mod:`flowscope.llm.queries` applies them to the landed tables.
"""
