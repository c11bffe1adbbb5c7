"""Operators that turn a crawl of documents into training data, and their queries."""
