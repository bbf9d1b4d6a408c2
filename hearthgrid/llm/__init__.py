"""Operators that prepare text for training language models.

Each module holds one operator: language identification, line and near-duplicate
removal, benchmark decontamination, licence scanning, quality and toxicity scores,
embedding near-duplicates, token files and sequence packing. `jobs` applies them to
the tables of a corpus folder. Nothing else in the library depends on this package.
"""
