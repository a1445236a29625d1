"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; :mod:`ledgerlens.llm.jobs`
applies them to a folder of tables.
"""
