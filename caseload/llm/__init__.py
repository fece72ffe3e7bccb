"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its tokenizer and hashing dependencies are
installed with the `llm` extra.
"""
