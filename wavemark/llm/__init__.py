"""Operators for preparing language-model training text.

Each module holds one operator with its own parameters, and one function
``(spark, folder) -> DataFrame`` in :mod:`wavemark.llm.jobs` that applies it to
a folder of Parquet tables. The rest of the library does not import this
package.
"""
