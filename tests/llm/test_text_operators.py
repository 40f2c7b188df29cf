"""Operators over small made-up documents, each held against a plain Python version."""

import hashlib
import random
import re
from collections import Counter

import pytest

from careflow.llm.decontamination import find_contamination
from careflow.llm.repeated_spans import remove_repeats
from careflow.llm.secret_scan import RULES, find_secrets, mandatory_trigrams, redacted
from careflow.llm.similar_sets import link_similar
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, row string"


def made_up_documents() -> list[tuple]:
    """Random words with copies, edits, shared passages, long and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=60))
    for base in texts[:12]:
        edited = base.split()
        edited[rng.randrange(len(edited))] = "changed"
        texts += [base, " ".join(edited), base[:50] + shared + base[50:]]
    texts += [None, "", " \n", "a", "É é", shared, shared.upper(), "ab " * 400, " ".join(rng.choices(words, k=5000))]
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def test_repeated_bytes(docs, texts):
    raw = {i: (t or "").encode() for i, t, _ in texts}
    seen = Counter(b[i:i + 200] for b in raw.values() for i in range(len(b) - 199))
    for row in remove_repeats(docs).collect():
        b, hit = raw[row.doc_id], set()
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                hit.update(range(i, i + 200))
        kept = bytes(x for i, x in enumerate(b) if i not in hit)
        runs = sum(i - 1 not in hit for i in hit)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), len(hit), runs)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeats_across_the_blocks_of_a_long_text(spark):
    rng = random.Random(6)
    shared = "".join(rng.choices("abcdefgh", k=200))
    texts = [(at, rng.randbytes(at // 2 - 45).hex() + shared + end, "x") for at, end in ((1 << 20, "!"), (1 << 24, "?"))]
    texts.append((1, "0" + shared, "x"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert got == {i: (len(t), 200, 1) for i, t, _ in texts}


def plain_groups(texts: list[tuple]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked id of each text, by comparing all pairs."""
    sets, root = {}, {}
    for i, t, _ in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = min(5, len(w))
        sets[i], root[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set(), i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def variants_of_one_text() -> list[tuple]:
    """Many made-up edits of one text, some alike, some only through others, some not at all."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(500)}" for _ in range(130)]
    texts = []
    for i in range(90):
        edited = list(base)
        for k in range(rng.randint(2, 14)):
            edited[rng.randrange(len(edited))] = f"new{rng.randrange(9) if k % 2 else i}"
        texts.append((i, " ".join(edited), "x"))
    return texts


def test_similar_sets(spark, docs, texts):
    for df, rows in [(docs, texts), (spark.createDataFrame(variants_of_one_text(), SCHEMA), variants_of_one_text())]:
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(df).collect()}
        assert got == plain_groups(rows)


@pytest.mark.parametrize("windows_per_block", [200_000, 20])
def test_contamination(spark, docs, texts, windows_per_block):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    items = [(1, texts[0][1]), (2, texts[12 + 40][1]), (3, "É é"), (4, "changed"), (5, None), (6, "...")]
    windows = {}
    for item, t in items:
        w = words(t)
        for s in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[s:s + 13]), set()).add(str(item))
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), windows_per_block)
    for row in found.collect():
        w, hit, which = words(texts[row.doc_id][1]), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in windows:
                    hit.update(range(s, s + n))
                    which |= windows[tuple(w[s:s + n])]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(which))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_secrets(spark):
    # All credentials here are made up for the test.
    rows = [(1, 'é password = "hunter2hunter2" and token: abc', "x"), (2, None, "x"), (3, "AKIA" + "A1" * 8, "x"),
            (4, "f" * 30 + " API_KEY=" + "0a" * 12, "x"), (5, "secret=token: abcdefgh", "x"), (5, "secret=token: abcdefgh", "x")]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA)).withColumn("clean", redacted(F.col("text"), F.col("secrets")))
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets], r.clean) for r in found.collect())
    assert [g[:2] for g in got] == [
        (1, [("assign", 2, 28)]), (2, []), (3, [("access", 0, 20)]), (4, [("hex", 0, 30), ("assign", 31, 63), ("hex", 39, 63)]),
        (5, []), (5, [])]
    assert got[0][2] == 'é [REDACTED]" and token: abc' and got[3][2] == "[REDACTED] [REDACTED]"


def test_redacted_text_holds_nothing_of_a_private_key(spark):
    # The keys are random characters made up for the test.
    rng = random.Random(3)
    lines = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=n)) for n in [64] * 25 + [22]]
    begin, end, headers = ("-----%s RSA PRIVATE KEY-----" % "BEGIN", "-----END RSA PRIVATE KEY-----",
                           ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""])
    keys = [glue.join([begin, *head, *lines, *tail]) for glue in ("\n", "\r\n", "\n  ", "\\n", "\n> ", " ")
            for head in ([], headers) for tail in ([end], []) if not (head and glue in ("\\n", "\n> ", " "))]
    rows = [(i, f"My key: {key}\nPlease keep it.", "x") for i, key in enumerate(keys)]
    rows += [(100, f"The line {begin} starts a key.", "x"), (101, "\n".join([begin, *lines * 4000]), "x")]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA))
    clean = {r.doc_id: r.clean for r in found.select("doc_id", redacted(F.col("text"), F.col("secrets")).alias("clean")).collect()}
    assert clean.pop(100) == "The line [REDACTED] starts a key." and clean.pop(101) == "[REDACTED]"
    assert set(clean.values()) == {"My key: [REDACTED]\nPlease keep it."}


def test_every_match_holds_its_trigrams():
    trigrams = {r.kind: mandatory_trigrams(r.pattern) for r in RULES}
    assert trigrams["hex"] == [] and any(c <= {"sec", "ret"} for c in trigrams["assign"])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeats(none), link_similar(none), find_contamination(none, items), find_secrets(none)):
        assert result.count() == 0


def test_pairs_of_sets_are_compared_without_python_batches(spark):
    from careflow.llm.similar_sets import _set_id, _similar, shingles
    words = [f"w{i}" for i in range(104)]
    # 100 shingles; of the second text 86 are the same, of the third 85: 86 / 114 is above 0.75, 85 / 115 is not.
    texts = [" ".join(words), " ".join(words[:90] + [f"x{i}" for i in range(14)]), " ".join(words[:89] + [f"y{i}" for i in range(15)])]
    ids = [_set_id(shingles(t)) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = spark.createDataFrame([(s, i) for i, s in enumerate(ids)], "set_id long, doc_id long")
    found = _similar(spark.createDataFrame([(ids[0], ids[1]), (ids[0], ids[2])], "a long, b long"), docs, first)
    assert "MapInPandas" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(ids[0], ids[1])]
