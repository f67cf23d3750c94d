"""Operators that prepare text corpora, vectors, pages and chats for model training.

Each module holds one operator and works on any DataFrame with the columns it
names; ``jobs`` applies them to whole tables.
"""
