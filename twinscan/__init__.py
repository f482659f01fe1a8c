"""twinscan: near-duplicate and copied-code detection on Spark.

Texts are cut into character shingles, signed with banded MinHash and
grouped by locality-sensitive hashing, so likely copies are found without
comparing every pair of documents. Candidates can then be verified by exact
Jaccard similarity and merged into connected sets.

Every operator is a plain function from DataFrame to DataFrame; the jobs in
``twinscan.plans`` chain them from the raw tables.
"""

from twinscan.params import ScanParams

__all__ = ["ScanParams"]
