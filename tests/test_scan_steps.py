import hashlib

import pytest
from pyspark.sql import functions as F

from twinscan.params import ScanParams
from twinscan.plans import scan_jobs

PARAMS = ScanParams(k=3, bands=4, rows=3)


def plain_hashes(shingle, params):
    """Each band's row hashes, from the definition: the first eight bytes of
    the MD5 of the shingle and band times row."""
    return {band: [int.from_bytes(hashlib.md5(f"{shingle}{band * row}".encode()).digest()[:8], "little", signed=True)
                   for row in range(1, params.rows + 1)] for band in range(1, params.bands + 1)}


@pytest.mark.parametrize("docs_in_part", [2, 4096])
def test_fanout_gives_every_occurrence_its_hashes(spark, monkeypatch, docs_in_part):
    monkeypatch.setattr(scan_jobs, "FANOUT_DOCS", docs_in_part)
    rows = [(i, "abc") for i in range(9)] + [(1, "abc"), (1, "x é"), (2, "\n\t ")]
    found = scan_jobs.band_fanout_rows(spark.createDataFrame(rows, "doc_id long, shingle string"), PARAMS).collect()
    assert sorted((r.doc_id, r.shingle, r.band_id, list(r.hashes)) for r in found) == sorted(
        (doc, s, band, own) for doc, s in rows for band, own in plain_hashes(s, PARAMS).items())


def test_one_bucket_aggregate_serves_groups_and_counts(spark, data_root, tmp_dir):
    scan_jobs.plagiarism_scan(spark, f"{data_root}/sf0.001", PARAMS, tmp_dir + "/scan")
    counts = {r.stage: (r.n_rows, r.n_docs) for r in spark.read.parquet(f"{tmp_dir}/scan/stage_metrics").collect()}
    signatures = spark.read.parquet(f"{tmp_dir}/scan/_signatures")
    buckets = signatures.groupBy("band_id", "signature").agg(F.collect_set("doc_id").alias("docs")).collect()
    groups = [b.docs for b in buckets if len(b.docs) > 1]
    assert counts["buckets"] == (len(buckets), len({d for b in buckets for d in b.docs}))
    assert counts["candidate_groups"] == (len(groups), len({d for g in groups for d in g}))


def test_hash_table_has_every_band_and_row(spark):
    shingles = ["abc", "abc", "é\t ", "🙂🙂🙂"]
    found = scan_jobs.hash_table(spark.createDataFrame([(s,) for s in shingles], "shingle string"), PARAMS).collect()
    assert sorted(map(tuple, found)) == sorted((s, band, row, value) for s in set(shingles)
                                               for band, own in plain_hashes(s, PARAMS).items() for row, value in enumerate(own, 1))
