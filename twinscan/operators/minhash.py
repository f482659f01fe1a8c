"""Banded MinHash signatures.

The signature of a token set in band b is the vector, over rows r = 1..R, of
the smallest signed h(token, salt(b, r)) among its tokens (see
``twinscan.functions.hashing``). Signing runs map-side in Arrow batches: each
input row (a file, or a slice of a token table) is reduced to B partial
signatures in its own task, and rows sharing an id are then merged with an
element-wise minimum that Spark combines before the shuffle. Nothing is
grouped by id before signing, so an id holding a large share of the rows does
not overload one task.

Hash values of tokens are kept in a bounded per-worker cache: a token's
distinct salts are hashed once per Python worker, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscan.functions.hashing import hash_rows
from twinscan.functions.text import char_shingles
from twinscan.params import DEFAULT, ScanParams
from twinscan.session import python_parallelism, ship_package, spread

SIGNATURE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("band_id", T.IntegerType()),
    T.StructField("signature", T.ArrayType(T.LongType())),
])

# rows of hash values held per worker (each row holds one value per distinct salt)
CACHE_ROWS = 40_000
# tokens whose hash rows are gathered at once when reducing one text
BLOCK_ROWS = 4_096
# hash rows whose minimum is taken at once, so that they fit a core's cache
MIN_ROWS = 128
# sets whose signatures are handed on together
SIGNED_AT_ONCE = 500
_MAX = np.iinfo(np.int64).max


class _HashCache:
    """Bounded token -> row-of-hashes cache for one salt layout.

    When full, the tokens looked up again since the last eviction are kept
    (at most half the capacity) and the rest are dropped, so tokens shared by
    many texts stay hashed while one-off tokens pass through."""

    def __init__(self, salts: list[int], capacity: int = CACHE_ROWS):
        self.salts = salts
        self.capacity = capacity
        self.index: dict[str, int] = {}
        self.matrix = np.empty((min(capacity, 1024), len(salts)), dtype=np.int64)
        self.hit = np.zeros(len(self.matrix), dtype=bool)

    def _evict(self) -> None:
        keep = [(t, r) for t, r in self.index.items() if self.hit[r]][: self.capacity // 2]
        rows = np.fromiter((r for _, r in keep), dtype=np.int64, count=len(keep))
        self.matrix[: len(keep)] = self.matrix[rows]
        self.index = {t: i for i, (t, _) in enumerate(keep)}
        self.hit[:] = False

    def rows_for(self, tokens: list[str]) -> np.ndarray:
        """Row numbers of ``tokens`` (distinct) in ``self.matrix``, hashing
        missing ones. The rows are valid until the next call."""
        missing = [t for t in tokens if t not in self.index]
        if len(self.index) + len(missing) > self.capacity:
            self._evict()
            missing = [t for t in tokens if t not in self.index]
            if len(self.index) + len(missing) > self.capacity:
                self.index = {}
                missing = list(tokens)
        start = len(self.index)
        if missing:
            need = start + len(missing)
            if need > len(self.matrix):
                size = max(need, min(2 * len(self.matrix), self.capacity))
                grown = np.empty((size, len(self.salts)), dtype=np.int64)
                grown[:start] = self.matrix[:start]
                self.matrix = grown
                self.hit = np.concatenate([self.hit, np.zeros(size - len(self.hit), dtype=bool)])
            self.matrix[start:need] = hash_rows(missing, self.salts)
            for i, t in enumerate(missing):
                self.index[t] = start + i
        idx = self.index
        rows = np.fromiter((idx[t] for t in tokens), dtype=np.int64, count=len(tokens))
        # only tokens found already cached count as hits
        self.hit[rows[rows < start]] = True
        return rows


_CACHES: dict[tuple, _HashCache] = {}


def _cache(salts: list[int]) -> _HashCache:
    key = tuple(salts)
    if key not in _CACHES:
        _CACHES.clear()
        _CACHES[key] = _HashCache(salts)
    return _CACHES[key]


def _min_over(cache: _HashCache, tokens: list[str]) -> np.ndarray:
    """Element-wise minimum of the hash rows of ``tokens`` (distinct)."""
    best = np.full(len(cache.salts), _MAX, dtype=np.int64)
    for start in range(0, len(tokens), BLOCK_ROWS):
        block = tokens[start:start + BLOCK_ROWS]
        rows = cache.rows_for(block)
        for i in range(0, len(rows), MIN_ROWS):
            np.minimum(best, cache.matrix[rows[i:i + MIN_ROWS]].min(axis=0), out=best)
    return best


def text_shingle_set(text: str, k: int, include_last: bool) -> set[str]:
    """Distinct ``k``-code-point windows of ``text``."""
    stop = len(text) - k + (1 if include_last else 0)
    return {text[i:i + k] for i in range(max(stop, 0))}


def _band_batch(ids: list, minima: list[np.ndarray], grid: np.ndarray, bands: int,
                rows: int, key_type: pa.DataType = pa.int64()) -> pa.RecordBatch:
    n = len(ids)
    if n == 0:
        values = np.empty(0, dtype=np.int64)
    else:
        values = np.stack(minima)[:, grid].reshape(-1)   # (n, bands, rows) flattened
    offsets = np.arange(0, n * bands * rows + 1, rows, dtype=np.int32)
    sig = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, type=key_type).take(pa.array(np.repeat(np.arange(n, dtype=np.int64), bands))),
         pa.array(np.tile(np.arange(1, bands + 1, dtype=np.int32), n), type=pa.int32()),
         sig],
        names=["doc_id", "band_id", "signature"])


def _text_signer(params: ScanParams, key_type: pa.DataType = pa.int64()):
    salts, grid = params.salt_grid()
    grid_arr = np.asarray(grid, dtype=np.int64)
    include_last = params.shingle_mode == "textbook"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(salts)
        for batch in batches:
            ids, minima = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if doc_id is None or text is None:
                    continue
                shingles = text_shingle_set(text, params.k, include_last)
                if not shingles:
                    continue
                ids.append(doc_id)
                minima.append(_min_over(cache, list(shingles)))
            yield _band_batch(ids, minima, grid_arr, params.bands, params.rows, key_type)

    return sign


def _set_signer(params: ScanParams):
    salts, grid = params.salt_grid()
    grid_arr = np.asarray(grid, dtype=np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(salts)
        for batch in batches:
            for start in range(0, batch.num_rows, SIGNED_AT_ONCE):
                ids, sets = batch.slice(start, SIGNED_AT_ONCE).columns
                minima = [_min_over(cache, read_codes(codes.values.to_numpy(), params.k)) for codes in sets]
                yield _band_batch(ids.to_pylist(), minima, grid_arr, params.bands, params.rows)

    return sign


def read_codes(codes: np.ndarray, k: int) -> list[str]:
    """The shingles of k <= 3 code points, of 21 bits each, that ``codes`` stand for."""
    points = np.stack([codes >> 21 * (k - 1 - i) & 0x1FFFFF for i in range(k)], axis=1)
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    return [text[i:i + k] for i in range(0, len(text), k)]


def _token_signer(params: ScanParams, key_type: pa.DataType = pa.int64()):
    salts, grid = params.salt_grid()
    grid_arr = np.asarray(grid, dtype=np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(salts)
        for batch in batches:
            groups: dict = {}
            for key, token in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key is None or token is None:
                    continue
                groups.setdefault(key, set()).add(token)
            ids = list(groups)
            vocab = list(set().union(*groups.values())) if groups else []
            if len(vocab) <= cache.capacity:
                # hash the batch's new tokens in one vectorised call
                where = dict(zip(vocab, cache.rows_for(vocab).tolist()))
                minima = [cache.matrix[[where[t] for t in groups[i]]].min(axis=0) for i in ids]
            else:
                minima = [_min_over(cache, list(groups[i])) for i in ids]
            yield _band_batch(ids, minima, grid_arr, params.bands, params.rows, key_type)

    return sign


# documents whose running minima one vocabulary task holds before it emits them
MAX_OPEN_DOCS = 20_000
# parts of the vocabulary that a document's tokens are signed in (see ``sign_by_vocabulary``)
TOKEN_SLICES = 4


def _grid_signer(params: ScanParams, key_type: pa.DataType = pa.int64()):
    """Arrow task for rows (id, token) sorted by token: each batch's distinct
    tokens are hashed once, rows are reduced per id with a NumPy segmented
    minimum, and running minima are kept per id until the task ends or too
    many ids are open."""
    salts, grid = params.salt_grid()
    grid_arr = np.asarray(grid, dtype=np.int64)

    def flush(acc: dict) -> pa.RecordBatch:
        ids = list(acc)
        return _band_batch(ids, [acc[i] for i in ids], grid_arr, params.bands, params.rows, key_type)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for batch in batches:
            ids = batch.column(0).to_pylist()
            toks = batch.column(1).to_pylist()
            keep = [j for j, (i, t) in enumerate(zip(ids, toks)) if i is not None and t is not None]
            if not keep:
                continue
            ids = [ids[j] for j in keep]
            toks = [toks[j] for j in keep]
            uniq = list(dict.fromkeys(toks))
            hashes = hash_rows(uniq, salts)
            pos = {t: n for n, t in enumerate(uniq)}
            tix = np.fromiter((pos[t] for t in toks), dtype=np.int64, count=len(toks))
            id_arr = np.asarray(ids, dtype=object if key_type == pa.string() else np.int64)
            order = np.argsort(id_arr, kind="stable")
            sorted_ids = id_arr[order]
            starts = np.flatnonzero(np.r_[True, sorted_ids[1:] != sorted_ids[:-1]])
            mins = np.minimum.reduceat(hashes[tix[order]], starts, axis=0)
            for d, m in zip(sorted_ids[starts].tolist(), mins):
                cur = acc.get(d)
                acc[d] = m if cur is None else np.minimum(cur, m)
            if len(acc) >= MAX_OPEN_DOCS:
                yield flush(acc)
                acc = {}
        if acc:
            yield flush(acc)

    return sign


def sign_by_vocabulary(rows: DataFrame, params: ScanParams = DEFAULT, string_ids: bool = False,
                       doc_groups: int | None = None) -> DataFrame:
    """Signatures of (doc_id, token) rows for large vocabularies.

    Rows are shuffled to a grid of (document group, token slice) cells, one
    for each task, and sorted by token, so a token is hashed once per document
    group instead of once per text holding it. Each task emits one partial
    signature per document it holds; these are merged per document. More
    tasks mean more document groups, so a document never has more than
    ``TOKEN_SLICES`` partial signatures.
    """
    spark = rows.sparkSession
    ship_package(spark)
    tasks = python_parallelism(spark)
    slices = min(TOKEN_SLICES, tasks)
    if doc_groups is None:
        doc_groups = max(1, tasks // slices)
    cell = (F.pmod(F.xxhash64("doc_id"), F.lit(doc_groups)) * slices
            + F.pmod(F.xxhash64("s"), F.lit(slices))).cast("int")
    ordered = (rows.select("doc_id", "s").repartitionById(doc_groups * slices, cell)
               .sortWithinPartitions("s"))
    key_type = pa.string() if string_ids else pa.int64()
    partial = ordered.mapInArrow(_grid_signer(params, key_type), _schema(string_ids))
    return merge_signatures(partial, params.rows)


VOCABULARY_PLAN_MIN_K = 5


def merge_signatures(signatures: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """Element-wise signed minimum of the signatures sharing (key, band_id).

    Partial signatures of parts of one token set (files of a hand-in, slices
    of a token table, separately stored tables) merge into the signature of
    the union. The aggregate is associative and commutative and combines
    map-side.
    """
    mins = [F.min(F.col("signature")[i]).alias(f"_m{i}") for i in range(rows)]
    return (signatures.groupBy(key, "band_id").agg(*mins)
            .select(key, "band_id", F.array(*[F.col(f"_m{i}") for i in range(rows)]).alias("signature")))


def sign_texts(docs: DataFrame, params: ScanParams = DEFAULT, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Signatures of the character-shingle sets of texts keyed by id.

    Rows sharing an id form one document with the union of their shingles;
    null ids or texts and texts without a shingle give no rows. Output
    (doc_id, band_id, signature), one row per document and band.
    """
    if params.k >= VOCABULARY_PLAN_MIN_K:
        # long shingles make large vocabularies: hash each one once
        include_last = params.shingle_mode == "textbook"
        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.explode(F.array_distinct(char_shingles(F.col(text_col), params.k, include_last)))
                           .alias("s"))
        return sign_by_vocabulary(rows, params)
    partial = unmerged_text_signatures(docs, params, id_col, text_col)
    return merge_signatures(partial, params.rows)


def sign_sets(sets: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """The signatures that ``sign_texts`` gives, from the documents' sets
    (doc_id, shingles) of shingle codes, for k <= 3. Each document is one row,
    so nothing is merged and no row moves."""
    ship_package(sets.sparkSession)
    return sets.select(F.col("doc_id").cast("long"), "shingles").mapInArrow(_set_signer(params), SIGNATURE_SCHEMA)


def _schema(string_ids: bool) -> T.StructType:
    return T.StructType([T.StructField("doc_id", T.StringType() if string_ids else T.LongType()),
                         *SIGNATURE_SCHEMA.fields[1:]])


def unmerged_text_signatures(docs: DataFrame, params: ScanParams = DEFAULT, id_col: str = "doc_id",
                             text_col: str = "text", string_ids: bool = False) -> DataFrame:
    """One signature per input row and band, before rows sharing an id are
    merged; ids are bigint, or strings with ``string_ids``."""
    src = spread(docs.select(F.col(id_col).cast("string" if string_ids else "long").alias("doc_id"),
                             F.col(text_col).alias("text")))
    key_type = pa.string() if string_ids else pa.int64()
    return src.mapInArrow(_text_signer(params, key_type), _schema(string_ids))


def sign_tokens(tokens: DataFrame, params: ScanParams = DEFAULT, id_col: str = "id",
                token_col: str = "token", string_ids: bool = False, plan: str = "vocabulary") -> DataFrame:
    """Signatures of the token sets of ids, from a table of (id, token) rows.

    plan 'vocabulary' (default) hashes each distinct token once per document
    group (``sign_by_vocabulary``); plan 'cache' reduces each Arrow batch to
    partial signatures per id with the per-worker hash cache. Either way an id
    with very many tokens is spread over many tasks and its partial signatures
    are merged. Output (doc_id, band_id, signature); ids are bigint, or
    strings with ``string_ids``.
    """
    id_type = "string" if string_ids else "long"
    src = tokens.select(F.col(id_col).cast(id_type).alias("doc_id"),
                        F.col(token_col).cast("string").alias("s"))
    if plan == "vocabulary":
        return sign_by_vocabulary(src, params, string_ids)
    key_type = pa.string() if string_ids else pa.int64()
    partial = spread(src).mapInArrow(_token_signer(params, key_type), _schema(string_ids))
    return merge_signatures(partial, params.rows)


def with_parameters(signatures: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Attach the parameters that made a signature table to each row."""
    return signatures.select(
        "doc_id", "band_id", "signature",
        F.lit(params.k).alias("k"), F.lit(params.bands).alias("bands"), F.lit(params.rows).alias("rows"),
        F.lit(params.shingle_mode).alias("shingle_mode"), F.lit(params.salt_mode).alias("salt_mode"))


PARAMETER_COLUMNS = ["k", "bands", "rows", "shingle_mode", "salt_mode"]


def compatibility(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row (compatible, mismatch) telling whether two stored signature
    tables were made with the same parameters.

    A parameter mismatches when either table holds other than exactly one
    value of it, or the two single values differ; 'rows' also mismatches when
    any signature's length differs from its rows value.
    """
    def summary(df: DataFrame, side: str) -> DataFrame:
        aggs = []
        for c in PARAMETER_COLUMNS:
            aggs += [F.count_distinct(c).alias(f"{side}_{c}_n"), F.min(c).alias(f"{side}_{c}_v"),
                     F.count(F.when(F.col(c).isNull(), 1)).alias(f"{side}_{c}_nulls")]
        aggs.append(F.count(F.when(F.size("signature") != F.col("rows"), 1)).alias(f"{side}_badlen"))
        return df.agg(*aggs)

    # two one-row summaries side by side
    both = summary(left, "l").join(summary(right, "r"), how="inner")
    flags = []
    for c in PARAMETER_COLUMNS:
        single_l = (F.col(f"l_{c}_n") == 1) & (F.col(f"l_{c}_nulls") == 0)
        single_r = (F.col(f"r_{c}_n") == 1) & (F.col(f"r_{c}_nulls") == 0)
        bad = ~(single_l & single_r & (F.col(f"l_{c}_v") == F.col(f"r_{c}_v")))
        if c == "rows":
            bad = bad | (F.col("l_badlen") > 0) | (F.col("r_badlen") > 0)
        flags.append(F.when(bad, F.lit(c)))
    mismatch = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return both.select((F.size(mismatch) == 0).alias("compatible"), mismatch.alias("mismatch"))


def checked_merge(tables: list[DataFrame], rows: int) -> DataFrame:
    """Merge stored signature tables after checking their parameters agree.

    Raises ValueError naming the mismatching parameters. The check reads only
    the small parameter summary of each table. Empty tables fit any other.
    """
    tables = [t for t in tables if not t.isEmpty()] or tables[:1]
    base = tables[0]
    for other in tables[1:]:
        row = compatibility(base, other).first()
        if not row["compatible"]:
            raise ValueError(f"signature tables were made with different parameters: {row['mismatch']}")
    merged = tables[0]
    for t in tables[1:]:
        merged = merged.unionByName(t)
    return merge_signatures(merged.select("doc_id", "band_id", "signature"), rows)
