"""Preparing text and embeddings for model training: de-duplication,
quality, packing, tokens, nearest neighbours and url reputation."""
