"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over documents, pages or embeddings; ``queries``
applies them to a folder of tables.
"""
