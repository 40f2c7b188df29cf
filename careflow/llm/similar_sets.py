"""Link documents whose sets of word shingles are alike, with PartEnum signatures.

Two sets with a Jaccard similarity of 0.75 differ in at most 2/7 of the larger one's size. The
shingles are dealt by hash into more parts than that, so some parts are equal in both; the hash
of a part is a signature. Sets are compared within bands of size: each signs for its own band
and for the next larger one. Signatures are matched in buckets of bounded size.

A signature that few sets share makes all of its pairs. One that many share first makes pairs
with one leading member only; leaders vary among signatures, which joins a family of copies. A set's size tells how many
signatures it shares with any similar one. After that only sets with as many widely shared
signatures, in different families, can still be linked. Sets that are alike have one of the
rarest quarter of their shingles in common, and only such sets make pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from careflow.llm.staging import staged
from careflow.llm.text_hashing import BYTE_VALUES, mixed, prefix_sums, span_hashes
from careflow.sources.tables import load

SHINGLE_WORDS = 5
SPARE = 8
FEW = 6
LEADERS = 4
DOCUMENTS_PER_BUCKET = 4000
_BAND = 4 / 3

_FOLDED = BYTE_VALUES.copy()
_FOLDED[65:91] = BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted 64-bit hashes. Words are what ASCII white
    space separates, A to Z in lower case; a shorter text is one shingle."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return np.zeros(0, np.uint64)
    words = span_hashes(prefix_sums(data, _FOLDED), start, end)
    width = min(SHINGLE_WORDS, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = mixed(grams + words[i:len(words) - width + 1 + i])
    return np.unique(grams)


def spare(size: int) -> int:
    """How many signatures, at least, a set of ``size`` shares with a similar one (or one)."""
    return min(SPARE, size // 6)


def _parts(size: int) -> list[tuple[int, int, int]]:
    """For the size's own band and the next: the band, the number of parts, and how many of them
    can differ from those of a similar set."""
    own = math.floor(math.log(size, _BAND) + 1e-9)
    tops = [(band, _BAND ** (band + 1)) for band in (own, own + 1)]
    return [(band, math.ceil(2 * top) if top < 150 else math.ceil(0.31 * top) + 2 * SPARE,
             math.floor((size + min(top, size * 4 / 3)) / 7)) for band, top in tops]


def shared_at_least(grams: np.ndarray) -> int:
    """How many signatures the set shares with every similar one."""
    filled = [np.count_nonzero(np.bincount(_part(grams, parts), minlength=parts)) - differ for _, parts, differ in _parts(len(grams))]
    return max(1, spare(len(grams)), min(filled))


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    return ((grams >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)


def signatures(grams: np.ndarray) -> np.ndarray:
    """The set's signatures for its own size band and the next."""
    found, size = [], len(grams)
    for band, parts, differ in _parts(size):
        part = _part(grams, parts).astype(np.uint64)
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        content = np.add.reduceat(mixed(grams[order] + np.uint64(band)), first)
        found.append(mixed(content + part[first] * np.uint64(0x9E3779B97F4A7C15)))
        if len(first) < differ + max(1, spare(size)):
            # Too few parts hold anything to promise equal ones: empty parts sign as well.
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            found.append(mixed(mixed(empty + np.uint64(band << 32)) + np.uint64(1)))
    return np.concatenate(found)


def _set_id(grams: np.ndarray) -> int:
    """One number for equal sets, not negative."""
    return int(mixed(np.array([np.add.reduce(mixed(grams))], np.uint64) + np.uint64(len(grams)))[0] >> np.uint64(1))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                            "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], "Int64"),
                            "needed": [shared_at_least(s) if len(s) else 0 for s in sets]})


def _with_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Another text under the same document id is not the set that was asked for.
        sets = [(i, s) for i, s in zip(batch["set_id"], map(shingles, batch["text"])) if len(s) and _set_id(s) == i]
        yield pd.DataFrame({"set_id": pd.Series([i for i, _ in sets], dtype="int64"),
                            "grams": pd.Series([s.view(np.int64) for _, s in sets], dtype="object")})


def _signer(buckets: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, signed = [], []
            for text in batch["text"]:
                if len(grams := shingles(text)):
                    sets.append(_set_id(grams))
                    signed.append(signatures(grams))
            if not sets:
                continue
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in signed])
            every = np.concatenate(signed)
            bucket = (every >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            ids, rows = np.array(sets, "<i8"), []
            for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
                if j > i:
                    who, n = np.unique(owner[order[i:j]], return_counts=True)
                    rows.append((b, ids[who].tobytes(), n.astype("<u4").tobytes(), every[order[i:j]].astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "sets", "counts", "signatures"])
    return sign


def _match(table: pa.Table) -> pa.Table:
    """Pairs of sets that share a signature of one bucket, and how many such ``n`` they share;
    for signatures with more than FEW sets pairs with one of them, not counted in ``n``,
    and a row with ``signature`` for each set."""
    def joined(column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[column].to_pylist()), kind)

    node = np.repeat(joined("sets", "<i8"), joined("counts", "<u4"))
    sig = joined("signatures", "<u4")
    order = np.lexsort((mixed(node.astype(np.uint64) + sig % np.uint64(LEADERS)), sig))
    node, sig = node[order], sig[order]
    fresh = np.concatenate([[True], (sig[1:] != sig[:-1]) | (node[1:] != node[:-1])])
    node, sig = node[fresh], sig[fresh]
    first = np.flatnonzero(np.concatenate([[True], sig[1:] != sig[:-1]]))
    size = np.diff(np.append(first, len(sig)))
    leader, size = np.repeat(node[first], size), np.repeat(size, size)
    pairs = []
    for ahead in range(1, FEW):
        i = np.flatnonzero((size[:-ahead] <= FEW) & (sig[:-ahead] == sig[ahead:])) if len(sig) > ahead else np.zeros(0, int)
        pairs.append(np.stack([node[i], node[i + ahead]]))
    many = size > FEW
    star = many & (leader != node)
    pairs.append(np.stack([leader[star], node[star]]))
    apart = len(pairs[-1][0])
    pair, which = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1, return_inverse=True)
    which = which.ravel()
    n = np.bincount(which[:len(which) - apart], minlength=pair.shape[1])
    wide = (np.int64(table["bucket"][0].as_py()) << 32) + sig[many].astype(np.int64)
    none = np.full(pair.shape[1], -1)
    return pa.table({"a": np.concatenate([pair[0], node[many]]), "b": np.concatenate([pair[1], node[many]]),
                     "signature": np.concatenate([none, wide]), "n": np.concatenate([n, np.ones(len(wide), np.int64)])})


def _promising(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``found`` that share as many signatures as similar sets must. Widely
    shared ones are not matched pair by pair: a pair has no more of them than either set."""
    wide = found.filter("signature >= 0").groupBy(F.col("a").alias("set_id")).agg(F.count("*").alias("wide"))
    known = sizes.join(wide, "set_id", "left").select("set_id", "size", "needed", F.coalesce("wide", F.lit(0)))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return (found.filter("signature < 0").groupBy("a", "b").agg(F.sum("n").alias("n"))
            .join(known.toDF("a", "size_a", "needed_a", "wide_a"), "a").join(known.toDF("b", "size_b", "needed_b", "wide_b"), "b")
            .filter((100 * small >= 75 * large) & (F.col("n") + F.least("wide_a", "wide_b") >= F.greatest("needed_a", "needed_b")))
            .select("a", "b"))


def _between_families(shared: DataFrame) -> DataFrame:
    """Those of ``shared`` (item, node, root) whose item occurs in several families, with the
    number of its ``members`` and its largest family, ``main``."""
    common = (shared.groupBy("item", "root").count().groupBy("item")
              .agg(F.sum("count").alias("members"), F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("families"))
              .filter("families > 1").drop("families"))
    return shared.join(common, "item")


def _explode_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for node, root, text in zip(batch["node"], batch["root"], batch["text"]):
            if len(grams := shingles(text)) and _set_id(grams) == node:
                yield pd.DataFrame({"item": grams.view(np.int64), "node": node, "root": root})


def _across(shared: DataFrame, texts: DataFrame, first: DataFrame) -> DataFrame:
    """Pairs (a, b) of different families (``root``) that can still be alike, given the widely
    ``shared`` signatures (item, node, root).

    Only sets with as many of them as any similar set shares are looked at. Of such a set's
    shingles a similar one has three quarters; so without all but one of that number of its most
    common shingles it still has one in common with each. Of the families that meet at a shingle
    the members of the largest are never paired with each other.

    Shingles count from the rarest on. A pair meets only where the first one that both have could
    be: what either has from there on must suffice for the overlap that sets of their sizes need.
    Variants of one text that are too far apart have too many shingles of their own for that."""
    sets = first.withColumnRenamed("set_id", "node")
    open_ = (_between_families(shared).groupBy("node", "root").count().join(sets, "node").filter("count >= needed")
             .select("node", "root", "doc_id"))
    grams = staged(texts.join(open_, "doc_id").select("node", "root", "text")
                   .mapInPandas(_explode_grams, "item long, node long, root long").distinct(), "open-shingles")
    each = Window.partitionBy("node")
    few = staged(_between_families(grams).join(sets.select("node", "size"), "node")
                 .withColumn("place", F.row_number().over(each.orderBy("members", "item"))).withColumn("has", F.count("*").over(each))
                 .filter("place <= has - ceil(0.75 * size) + 1")
                 .select("item", "node", "root", "main", "size", (F.col("has") - F.col("place") + 1).alias("left")), "rare-shingles")
    other = few.select("item", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "size", "left")])
    return (few.filter("root <> main").join(other, "item")
            .filter("root <> root_b AND 7 * least(left, left_b, size, size_b) >= 3 * (size + size_b)")
            .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())


def _similar(pairs: DataFrame, texts: DataFrame, first: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are alike enough; ``first`` names a document of each set.

    Spark compares the two sets of a pair row by row: batches of pairs for Python would hold
    thousands of sets at once."""
    involved = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    grams = staged(texts.join(first.join(involved, "set_id", "left_semi"), "doc_id").select("set_id", "text")
                   .mapInPandas(_with_grams, "set_id long, grams array<long>").dropDuplicates(["set_id"]), "shingle-sets")
    left = grams.select(F.col("set_id").alias("a"), F.col("grams").alias("grams_a"))
    right = grams.select(F.col("set_id").alias("b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(left, "a").join(right, "b")
            # The same as 100 * shared >= 75 * union, with one look at what is shared.
            .filter(7 * shared >= 3 * (F.size("grams_a") + F.size("grams_b"))).select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``edges`` (a, b) connect it with.

    Each round links every node's neighbours to the smallest of them, first among larger ones
    and then among all, until nothing changes; a node's neighbours are never gathered."""
    def star(df: DataFrame, larger_only: bool) -> DataFrame:
        both = df if larger_only else df.union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        linked = both.join(least, "a")
        if larger_only:
            out = linked.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        else:
            out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return out.filter("a <> b").distinct()

    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = staged(star(star(now, False), True), "links")


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links of similarity 0.75 and more lead to. Texts
    without words have no shingles and are linked with nothing. Rows that repeat an id count
    as copies if their texts are alike, and have the same id anyway."""
    texts = docs.select("doc_id", "text")
    measured = staged(texts.mapInPandas(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, needed long"), "measured")
    buckets = max(8, math.ceil(measured.count() / DOCUMENTS_PER_BUCKET))
    found = staged(texts.select("text").mapInPandas(_signer(buckets), "bucket long, sets binary, counts binary, signatures binary")
                   .groupBy("bucket").applyInArrow(_match, "a long, b long, signature long, n long"), "signature-pairs")
    first = measured.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("needed").alias("needed"))
    pairs = staged(_promising(found, first.select("set_id", "size", "needed")), "pairs")
    links = staged(_similar(pairs, texts, first), "links")
    family = components(links)

    shared = (found.filter("signature >= 0").select(F.col("signature").alias("item"), F.col("a").alias("node")).join(family, "node", "left")
              .select("item", "node", F.coalesce("root", "node").alias("root")))
    across = staged(_across(shared, texts, first), "pairs")
    family = components(links.union(_similar(across, texts, first)))

    classes = first.join(family, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), "doc_id")
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "root").select("set_id", "component_id")
    return (measured.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def run_link_similar(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return link_similar(load(spark, root, "documents"))
