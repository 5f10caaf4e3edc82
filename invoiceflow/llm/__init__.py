"""Operators that prepare documents for training language models.

Each module holds one operator with its own general interface and, where a
report over the document tables is offered, a function of (spark, folder).
"""
