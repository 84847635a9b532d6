"""Operators that prepare text documents for training language models.

Each module holds one operator on a DataFrame of documents (an id and a text
column) and the job `(spark, tables_dir)` that applies it to the whole
`documents` table. Operators read only the columns they name, so other columns
may have any name.
"""
