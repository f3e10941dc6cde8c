"""Preparing web text for language-model training as Spark jobs.

Each module holds one operator on documents, pages or URLs. Operators take
and return DataFrames and keep the caller's other columns; the functions of
``docshift.llm.jobs`` run them over a folder of tables.
"""
