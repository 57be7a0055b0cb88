"""Preparation of language-model training text with Spark.

Every module holds one operator over tables of documents, pages or vectors;
``queries`` applies them to a folder of input tables.
"""
