"""Operators that turn crawled pages, documents, chats and vectors into training data."""
