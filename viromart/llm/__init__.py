"""Text corpus preprocessing for language model training.

Operators expect DataFrames with one of the standard column sets: (``doc_id``, ``text``),
(``page_id``, ``url``, ``html``) or (``vec_id``, ``embedding``). Extra columns, regardless of name,
are ignored, or passed through by operators that return whole documents.
"""
