"""Operations for preparing language-model training data: cleaning, selecting,
deduplicating and encoding documents, formatting conversations, vector search.

Each module holds one operation as functions from DataFrames to DataFrames;
:mod:`flipline.llm.queries` applies them to the tables of a folder.
"""
