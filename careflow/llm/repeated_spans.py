"""Remove long byte strings that occur more than once in a corpus.

A string is repeated if its 200 bytes start anywhere else. All strings that can be equal are
brought together by anchors: in every 200 bytes the smallest hash of 64 bytes marks the same
place, wherever the string occurs. Of the surroundings of an anchor that occurs again, all
strings of 200 bytes are sorted by their hash, and those that stand next to an equal one are
repeated. Equal surroundings are sorted once, which keeps the work small for copies."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.llm.staging import staged
from careflow.llm.text_hashing import mixed, prefix_sums, span_hashes
from careflow.sources.tables import load

REPEATED_BYTES = 200
ANCHOR_BYTES = 64
CONTEXTS_PER_BUCKET = 4_000
#: Long texts are searched in blocks of so many strings, so that a place in a block fits the low bits of a hash.
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def anchors(sums: np.ndarray, length: int = REPEATED_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors: of each ``length`` bytes, the smallest hash, leftmost."""
    n, wanted = len(sums) - ANCHOR_BYTES, length - ANCHOR_BYTES + 1
    places = [np.zeros(0, np.int64)]
    for block in range(0, n - wanted + 1, _BLOCK):
        start = np.arange(block, min(n, block + _BLOCK + wanted - 1))
        grams = span_hashes(sums, start, start + ANCHOR_BYTES)
        least, width = (grams & ~_PLACE) | (start - block).astype(np.uint64), 1
        while width < wanted:
            ahead = min(width, wanted - width)
            least = np.minimum(least[:-ahead], least[ahead:])
            width += ahead
        places.append(block + np.unique(least & _PLACE).astype(np.int64))
    place = np.unique(np.concatenate(places))
    return place, span_hashes(sums, place, place + ANCHOR_BYTES)


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = _bytes(text)
            if len(data) < REPEATED_BYTES:
                continue
            sums = prefix_sums(data)
            at, anchor = anchors(sums)
            start = np.maximum(at + ANCHOR_BYTES - REPEATED_BYTES, 0)
            end = np.minimum(at + REPEATED_BYTES, len(data))
            context = mixed(span_hashes(sums, start, end) + (at - start).astype(np.uint64))
            rows.append(pd.DataFrame({"doc_id": doc_id, "anchor": anchor.view(np.int64), "context": context.view(np.int64),
                                      "start": start, "lead": (at - start).astype(np.int32), "size": (end - start).astype(np.int32)}))
        if rows:
            yield pd.concat(rows)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        data = []
        for text, cuts in zip(batch["text"], batch["cuts"]):
            raw = (text or "").encode("utf-8", "surrogatepass")
            data += [(c["anchor"], c["context"], c["copies"], c["lead"], raw[c["start"]:c["start"] + c["size"]]) for c in cuts]
        yield pd.DataFrame(data, columns=["anchor", "context", "copies", "lead", "data"])


def repeated_ranges(data: list[bytes], group: np.ndarray, lead: np.ndarray, copies: np.ndarray,
                    length: int = REPEATED_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the strings of ``data``: (index into ``data``, start, end) of each maximal
    stretch whose strings of ``length`` bytes start elsewhere in the same ``group``, at the
    same distance from the anchor, or in a further copy."""
    text = np.frombuffer(b"".join(data), np.uint8)
    size = np.fromiter(map(len, data), np.int64, len(data))
    first = np.cumsum(size) - size
    suffixes = np.maximum(size - length + 1, 0)
    owner = np.repeat(np.arange(len(data)), suffixes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    at = first[owner] + inside
    key = span_hashes(prefix_sums(text), at, at + length)
    key = mixed(key + mixed(group.view(np.uint64)[owner] + (inside - lead[owner] + (1 << 20)).astype(np.uint64)))

    order = np.argsort(key)
    head = np.flatnonzero(np.concatenate([[True], key[order[1:]] != key[order[:-1]]]))[:len(order)]
    found = np.add.reduceat(copies[owner[order]], head) > 1 if len(head) else np.zeros(0, bool)
    repeated = np.zeros(len(owner) + 1, bool)
    repeated[order] = np.repeat(found, np.diff(np.append(head, len(order))))

    begins = repeated[:-1] & ~(np.concatenate([[False], repeated[:-2]]) & (inside > 0))
    stops = repeated[:-1] & ~(repeated[1:] & np.concatenate([owner[1:] == owner[:-1], [False]]))
    b, e = np.flatnonzero(begins), np.flatnonzero(stops)
    return owner[b], inside[b], inside[e] + length


def _index(table: pa.Table) -> pa.Table:
    anchor, context, copies, lead = (table[c].to_numpy() for c in ("anchor", "context", "copies", "lead"))
    which, start, end = repeated_ranges(table["data"].to_pylist(), anchor, lead, copies)
    return pa.table({"anchor": anchor[which], "context": context[which], "from": start, "to": end})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            raw, at, kept, cut = (text or "").encode("utf-8", "surrogatepass"), 0, [], []
            for start, end in sorted((s["from"], s["to"]) for s in (spans if spans is not None else ())):
                if cut and start <= cut[-1][1]:
                    cut[-1][1] = max(cut[-1][1], end)
                else:
                    cut.append([start, end])
            for start, end in cut:
                kept.append(raw[at:start])
                at = end
            kept = b"".join([*kept, raw[at:]])
            rows.append((doc_id, len(raw), len(raw) - len(kept), len(cut), hashlib.sha256(kept).hexdigest(),
                         kept.decode("utf-8", "replace")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; ids are unique) without its repeated bytes.

    Returns ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and
    ``kept_text``, in which a character cut in half shows as a replacement mark. Null, empty
    and short texts lose nothing."""
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = texts.mapInPandas(_surroundings, f"doc_id {kind}, anchor long, context long, start long, lead int, size int")
    again = seen.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("differ")).filter("n > 1")
    seen = staged(seen.join(again.select("anchor", "differ"), "anchor"), "repeated-anchors")

    distinct = (seen.groupBy("anchor", "context", "differ")
                .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "lead", "size")).alias("one")))
    cuts = (distinct.filter("differ").select("one.doc_id", F.struct("anchor", "context", "copies", "one.lead", "one.start", "one.size").alias("cut"))
            .groupBy("doc_id").agg(F.collect_list("cut").alias("cuts")))
    buckets = max(1, math.ceil(distinct.filter("differ").count() / CONTEXTS_PER_BUCKET))
    partly = (texts.join(cuts, "doc_id").select("text", "cuts")
              .mapInPandas(_cut, "anchor long, context long, copies long, lead int, data binary")
              .groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(_index, "anchor long, context long, `from` long, `to` long"))
    wholly = (distinct.filter(f"NOT differ AND one.size >= {REPEATED_BYTES}")
              .select("anchor", "context", F.lit(0).cast("long").alias("from"), F.col("one.size").cast("long").alias("to")))
    spans = (seen.select("doc_id", "anchor", "context", "start").join(partly.union(wholly), ["anchor", "context"])
             .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"),
                                                           (F.col("start") + F.col("to")).alias("to"))).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInPandas(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated strings take from each document."""
    return remove_repeats(load(spark, root, "documents")).drop("kept_text")
