"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface over DataFrames;
`podium.llm.jobs` binds them to the tables of a source folder.
"""
