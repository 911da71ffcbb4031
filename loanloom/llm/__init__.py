"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer `doc_id` and a `text`. Unless documented otherwise, null text is treated
as empty, every input row produces an output row (including duplicates and rows with null ids), empty
input produces empty output, and output columns overwrite input columns with the same name.
"""
