"""Preparing text corpora for language-model training, as Spark jobs.

Language identification, exact and near deduplication, repeated-passage
removal, personal data, benchmark decontamination, URL filtering,
language-model scoring, packing and token files. Nothing else in the library
depends on this subpackage.
"""
