"""Retrieval for question answering: similarity search over stored examples and keyword search over documents."""
