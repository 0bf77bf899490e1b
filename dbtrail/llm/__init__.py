"""Preparing text and embeddings for language-model training.

One module per operator; ``queries`` applies them to a folder of tables.
"""
