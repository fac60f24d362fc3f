"""Preparing the text of a corpus for language-model training.

Each module holds one operator over a `documents` table (doc_id, text, lang,
source, n_chars) or an `embeddings` table. `queries` applies them to the tables
of a folder; the operators themselves take DataFrames.
"""
