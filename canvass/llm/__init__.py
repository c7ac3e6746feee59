"""Text preprocessing for LLM training: filtering, deduplication, tokenization, packing and web archives.

Operators take any DataFrame and the names of their input columns. Other columns pass through unchanged,
except that an output column overwrites an input column of the same name.
"""
