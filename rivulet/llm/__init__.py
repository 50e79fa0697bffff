"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: sharding, line deduplication, packing, token
files, distribution rules, source mixing, similarity joins, nearest
neighbours, site-aware quality scores, toxicity scores, word-table encoding,
source audits and spelling groups.  ``queries`` applies
them to the named tables of a table folder.
"""
