"""Operators that prepare a document corpus for training language models.

Each module holds one operator, a function from DataFrames to DataFrames;
:mod:`corpuslens.llm.queries` runs each over a folder of tables.
"""
