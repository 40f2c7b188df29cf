"""Group the spellings of a word: every word of a corpus is led to the more frequent words that
differ from it by one character.

Two words are one edit apart exactly if their common beginning and common end together reach the
longer one's length less one. Such words agree in all but one third of their characters, so words
that share two thirds meet in a tile: a block of words, laid out as a matrix of code points, that
is compared with itself or with another block as a whole. Large groups are dealt to several blocks,
and every pair of blocks is one tile, so no task holds more than two blocks of a group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from careflow.llm.staging import staged

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as the word it stands for.
FORM_RATIO = 2
BLOCK_WORDS = 256
_CELLS = 1 << 20


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters in the texts, A to Z in lower case. A null
    text has none."""
    word = F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return docs.select("doc_id", word.alias("word")).select("doc_id", F.translate(
        "word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def _tiles(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Every word once for each tile it stands in. ``size`` is the longer length of the tile's
    pairs, ``third`` the part in which they differ, ``rest`` what they share."""
    size, third = F.col("size"), F.col("third")
    start, end = F.expr("size * third div 3"), F.expr("size * (third + 1) div 3")
    placed = (vocabulary.select("word", "n", F.length("word").alias("length"))
              .withColumn("size", F.explode(F.array("length", F.col("length") + 1)))
              .withColumn("third", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
              .withColumn("rest", F.concat(F.substring("word", F.lit(1), start), F.lit(" "), F.right("word", size - end))))
    key = ["size", "third", "rest"]
    large = (placed.groupBy(*key).count().filter(F.col("count") > block_words)
             .withColumn("blocks", F.ceil(F.col("count") / block_words)).drop("count"))
    return (placed.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n"))


def _matches(rows: list[tuple], tiles: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs among ``rows`` that share a tile and differ by one edit."""
    size, third, _, low, high, block, words, _ = zip(*rows)
    n, width = len(words), max(map(len, words))
    tile, size, block = np.array(tiles), np.array(size), np.array(block)
    length = np.array([len(w) for w in words])
    # Pairs of two blocks meet in the tile of both, pairs within a block in that block's own.
    open_ = (tile[:, None] == tile) & (np.maximum(length[:, None], length) == size)
    open_ &= (block == np.array(low))[:, None] & (block == np.array(high))
    shared = []
    for spelled in (words, [w[::-1] for w in words]):
        points = np.array(spelled, f"<U{width}").view(np.uint32).reshape(n, width)
        alike, total = open_.copy(), np.zeros((n, n), np.int32)
        for column in points.T:
            alike &= (column[:, None] == column) & (column != 0)
            if not alike.any():
                break
            total += alike
        shared.append(total)
    begin, end = shared
    # A pair that meets in several thirds counts in the first.
    start = size * np.array(third) // 3
    near = open_ & (begin + end >= size - 1) & ((np.array(third) == 0) | (end < size - start)) & ~np.eye(n, dtype=bool)
    return np.nonzero(near)


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All pairs of ``vocabulary`` (distinct ``word`` with ``n``) that differ by one inserted,
    deleted or replaced character, in both orders: word, n, near and near_n."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tiles, count = [], [], 0

        def found() -> pa.RecordBatch:
            a, b = _matches(rows, tiles)
            # Within a block each pair comes in both orders, between two blocks in one.
            both = [(i, j) for i, j in zip(a.tolist(), b.tolist())]
            both += [(j, i) for i, j in both if rows[i][5] != rows[j][5]]
            return pa.RecordBatch.from_arrays([
                pa.array([rows[i][6] for i, _ in both], pa.string()), pa.array([rows[i][7] for i, _ in both], pa.int64()),
                pa.array([rows[j][6] for _, j in both], pa.string()), pa.array([rows[j][7] for _, j in both], pa.int64())],
                ["word", "n", "near", "near_n"])

        lines = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, tile in groupby(lines, key=lambda row: row[:5]):
            tile = list(tile)
            if len(tile) == 1:
                continue
            if rows and (len(rows) + len(tile)) * tile[0][0] * len(tile) > _CELLS or len(rows) >= block_words:
                yield found()
                rows.clear(), tiles.clear()
            count += 1
            rows += tile
            tiles += [count] * len(tile)
        if rows:
            yield found()

    key = ["size", "third", "rest", "low", "high"]
    return (_tiles(vocabulary, block_words).repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(compared, "word string, n long, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that its forms lead to. Each step doubles how far they are
    followed; as counts double from form to form, few steps are needed."""
    at = staged(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(at.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")),
                       "word-roots")
        at = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return at


def group_spellings(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Spelling variants among ``words``, one row per occurrence (further columns are ignored).

    Returns every word of ``min_length`` characters and ``min_count`` occurrences or more: word,
    ``n`` (occurrences), ``n_near`` (words that differ by one character), ``form`` (the most
    frequent of them, of equally frequent ones the first in code-point order, if at least twice
    as frequent as the word, else null), ``form_n`` (its occurrences) and ``root`` (where forms of
    forms end; the word itself if it has none). Null words do not count. No rows in, no rows out."""
    vocabulary = staged(words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                        .filter(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary, block_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = F.when(-F.col("best.less") >= FORM_RATIO * F.col("n"), -F.col("best.less"))
    forms = staged(vocabulary.join(best, "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(form_n.isNotNull(), F.col("best.near")).alias("form"), form_n.alias("form_n")), "word-forms")
    return forms.join(_roots(forms), "word").select("word", "n", "n_near", "form", "form_n", "root")
