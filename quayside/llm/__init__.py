"""Preparing text corpora for language-model training, as Spark jobs over whole tables.

Every module offers one operator on DataFrames of documents; ``queries`` applies
them to the tables of a data folder.  The other packages of the library do not
depend on this one.
"""
