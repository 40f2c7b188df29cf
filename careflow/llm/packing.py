"""Tokenise documents and pack them into training sequences of a fixed length.

Packing is best-fit decreasing: overlong documents are first cut into full windows, then the
remaining pieces, longest first, each go to the open window they fill best. A segment tree
over remaining capacities finds that window. Pieces are dealt at random into groups of a
bounded number of documents, and each group is packed on its own."""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from careflow.sources.tables import load

WINDOW = 4096
END_OF_DOCUMENT = 2
DOCUMENTS_PER_GROUP = 10_000
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TEXT_PER_STEP = 16_000_000
_CACHED_WORDS = 1_000_000
_MARKS_AFTER_WORD = r"([a-z0-9])([.,;:!?$%#&*]+)([ \t-\r]|$)"


class WordTokenizer:
    """Token ids of texts from the ids of their words, which are kept between texts.

    The vocabulary knows no capitals. It never joins text across white space, nor a letter or
    digit with a mark that follows it, so the pieces have the ids that they have in the whole
    text. It does join marks with each other, as in ``).``: such runs stay whole. So do marks
    after letters beyond ASCII, some of which end in a combining mark once normalised."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}

    def _word_ids(self, words: list[str]) -> list[bytes]:
        known = self._known
        if new := [w for w in words if w not in known]:
            if len(known) > _CACHED_WORDS:
                known.clear()
                known[""], new = b"", words
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, one after another, and each text's bounds among them."""
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), _MARKS_AFTER_WORD, r"\1 \2\3")
        split = pc.ascii_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(size) - size
        index = words.indices.to_numpy()
        n = size[index]
        end = np.cumsum(n)
        kind = np.int32 if len(end) and max(end[-1], first[-1]) < 1 << 31 else np.int64
        at = np.arange(end[-1] if len(end) else 0, dtype=kind) + np.repeat((first[index] - (end - n)).astype(kind), n)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.frombuffer(b"".join(ids), np.uint32)[at].astype("<u4", copy=False), np.concatenate([[0], end])[offsets]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``_TEXT_PER_STEP`` bytes of text, one document at least."""
    size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    step = (np.cumsum(size) - size) // _TEXT_PER_STEP
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def _cutter(tokenizer_path: str, window: int, end_id: int) -> Callable:
    end_bytes = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _TOKENIZERS:
            _TOKENIZERS[tokenizer_path] = WordTokenizer(tokenizer_path)
        for batch in (s for b in batches if b.num_rows for s in _steps(b)):
            ids, bounds = _TOKENIZERS[tokenizer_path].encode(pc.fill_null(batch["text"], ""))
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
                data, total = ids[a:b].tobytes() + end_bytes, int(b - a) + 1
                rows += [(doc_id, s, min(window, total - s), total, data[4 * s:4 * (s + window)])
                         for s in range(0, total, window)]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return cut


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                     end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document as pieces of at most ``window`` tokens, ``end_id`` being its last token.

    ``ids`` holds little-endian unsigned 32-bit token ids. A null or empty text is one piece
    with ``end_id`` alone. Rows that repeat an id are documents of their own."""
    return docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer_path, window, end_id), _PIECES)


class BestFit:
    """Open windows by remaining capacity, under a segment tree that finds the tightest."""

    def __init__(self, window: int) -> None:
        self._window, self._leaves = window, 1 << window.bit_length()
        self._some = [False] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(window + 1)]
        self._opened = 0

    def _mark(self, capacity: int) -> None:
        node = capacity + self._leaves
        self._some[node] = bool(self._open[capacity])
        while node > 1:
            node //= 2
            self._some[node] = self._some[2 * node] or self._some[2 * node + 1]

    def _tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that an open window has."""
        node = length + self._leaves
        if not self._some[node]:
            while node > 1 and (node % 2 or not self._some[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._some[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """The window that takes a piece of ``length`` tokens, and the piece's offset there."""
        capacity = self._tightest(length)
        if capacity is None:
            capacity, number = self._window, self._opened
            self._opened += 1
        else:
            number = self._open[capacity].pop()
            self._mark(capacity)
        if left := capacity - length:
            self._open[left].append(number)
            self._mark(left)
        return number, self._window - capacity


def _packer(window: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, fit = None, BestFit(window)
        for batch in batches:
            sequence, offset = [], []
            for g, length in zip(batch["pack_group"].to_pylist(), batch["length"].to_pylist()):
                if g != group:
                    group, fit = g, BestFit(window)
                number, at = fit.place(length)
                sequence.append((g << 32) + number)
                offset.append(at)
            kept = [n for n in batch.schema.names if n != "pack_group"]
            yield pa.RecordBatch.from_arrays(
                [*[batch[n] for n in kept], pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                [*kept, "sequence_id", "offset"])

    return pack


def pack_pieces(pieces: DataFrame, documents: int, window: int = WINDOW,
                documents_per_group: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, start, length and any others).

    ``documents`` is their number of documents and sets how many groups there are. Spark sorts
    each group; the packing itself reads it as a stream and keeps only the open windows."""
    groups = max(1, math.ceil(documents / documents_per_group))
    dealt = (pieces.drop("pack_group", "sequence_id", "offset")
             .withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
             .repartition(groups, "pack_group")
             .sortWithinPartitions("pack_group", F.desc("length"), "doc_id", "start"))
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema if f.name != "pack_group"]
    return dealt.mapInArrow(_packer(window), ", ".join([*columns, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Packed pieces of all ``docs`` (doc_id, text) with their token ids."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_path, window), docs.count(), window)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids in their place."""
    docs = load(spark, root, "documents")
    pieces = tokenized_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, docs.count()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
