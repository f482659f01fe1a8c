"""The operators applied to the corpus tables, each over the whole table.

Every job takes the session and the folder that holds the tables as
``<name>.parquet``. Vocabularies are read from ``tokenizer_dir``, by default
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscan.llm.byte_pairs import BytePairs, read_ranks, round_trip_function, token_number
from twinscan.llm.decontamination import find_leaks
from twinscan.llm.language_id import fit_languages, language_column
from twinscan.llm.line_dedup import remove_repeated_chunks
from twinscan.llm.mixing import plan_mix, word_count
from twinscan.llm.periodic_runs import periodic_runs, run_list
from twinscan.llm.prefix_trie import conversation_paths, ending_checksums, prefix_trie
from twinscan.llm.secret_scan import scan_secrets
from twinscan.llm.sharding import shard_rows
from twinscan.llm.simhash import near_duplicates
from twinscan.llm.top_k import top_k
from twinscan.session import materialize, read_table

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ENGLISH_VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, in the order in
    which the documents are first due; documents it leaves out come last.

    (doc_id, size, source_size, target, taken, position): sizes, the source's
    target and the words taken are in words, ``position`` is the progress of
    the training, from 0 to 1.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda s, t: s + t["words"])
    return (plan_mix(docs, size=F.col("words"))
            .select("row.doc_id", "size", "source_size", "target", taken.alias("taken"),
                    F.get("takes", F.lit(0))["position"].alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that occur elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)


def predicted_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): every document's language.

    A fifth of the documents, chosen by a checksum of the id, is held out from
    learning, so that the predictions can be judged on it; rows without an id
    are not. The language is null if no labelled text is there to learn from.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out), vocabulary_path(MULTILINGUAL_VOCABULARY, tokenizer_dir))
    return (docs.select("doc_id", held_out.alias("held_out"), language_column(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def sharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """The shard and slot of every document, shards differing by one row at most.

    ``size`` is the text's bytes plus one, ``text_crc32`` its checksum (0 for
    null). ``law`` names what is balanced; ``grown_shard`` is only for laws by
    key and stays null.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(sized, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts of those found by format, their
    checksum, and all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    found = scan_secrets(docs, vocabulary_path(ENGLISH_VOCABULARY, tokenizer_dir))
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.col("format_sha256").alias("base_sha256"), spans.alias("spans"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment): benchmark items
    of which a document holds at least 0.8 of the five-word shingles."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups of documents
    by fingerprints of four-word shingles that differ in four bits at most."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str, query_step: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the 20 highest inner products of every
    ``query_step``-th embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, F.col("vec_id") % query_step == 0)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document's tokens.

    The checksums are those of the ids, as little-endian unsigned 32-bit
    integers, and of the bytes that the ids decode to, so a token file made
    elsewhere can be compared with the documents it came from.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_trip = round_trip_function(spark, BytePairs(read_ranks(vocabulary_path(ENGLISH_VOCABULARY, tokenizer_dir))))
    return (docs.select("doc_id", round_trip("text").alias("t"))
            .select("doc_id", token_number(F.col("t.ids")).alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
                    F.sha2("t.decoded", 256).alias("decoded_sha256")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each of ``docs`` (doc_id, text), one row each.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256): the number of runs; the run that repeats its period most
    often, with 1,000 times that number, nulls if there is none; and checksums
    of all runs and of the text without their repeats.
    """
    found = (docs.select("doc_id", periodic_runs(docs.sparkSession, F.col("text")).alias("found"))
             .select("doc_id", run_list(F.col("found")).alias("runs"), "found.collapsed"))
    # compared as products, as rounded quotients could be equal
    worst = F.reduce("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), worst.alias("worst"),
                         F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "worst.start", "worst.length", "worst.period",
                    F.expr("worst.length * 1000 div worst.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations, one row for each distinct sequence of first turns.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256): see ``prefix_trie``. The checksum is that of
    the ids of the conversations that end there. ``turns`` and
    ``conversations`` are those of ``conversation_paths``.
    """
    paths = materialize(conversation_paths(turns, conversations), "paths")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(bytearray()), 256))
    return (prefix_trie(paths).join(ending_checksums(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), ends.alias("ends_sha256")))
