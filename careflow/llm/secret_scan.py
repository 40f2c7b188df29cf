"""Find secrets in documents with a trigram index over the text.

From each rule's pattern follow trigrams that every match must contain. Documents are indexed
by the trigrams that some rule asks for; a rule's postings are intersected, and only documents
in all of them are searched with the pattern itself. A rule without such trigrams searches
every document. All of it runs as Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op, _parser

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.sources.tables import load


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``shortest`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: A private key to its END line or, where that is missing, over its headers and base64 lines.
_PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:"
                r"[^-]*+(?:-[^-]++)*+-{5,}END [A-Z ]{0,30}PRIVATE KEY-----"
                r"|(?:\s+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:[^A-Za-z0-9+/=-]{0,20}+[A-Za-z0-9+/=]{16,}+)*+"
                r"(?:[^A-Za-z0-9+/=-]{1,20}+[A-Za-z0-9+/=]++(?=[^A-Za-z0-9+/=\n\\]*+(?:[\n\\]|\Z)))?+)")

RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
BASE_KINDS = ("assign", "access", "hex")
REDACTED = "[REDACTED]"

_GAP = "\n"
_MOST_ALTERNATIVES = 64


def _strings(parsed) -> set[str]:
    """What a parsed pattern can match, lower case, with a gap for whatever is not literal."""
    found = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            here = {chr(value).lower()}
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            here = {chr(v).lower() for _, v in value}
        elif kind is op.BRANCH:
            here = set().union(*map(_strings, value[1]))
        elif kind is op.SUBPATTERN:
            here = _strings(value[3])
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            here = {"", *_strings(value[2])}
        else:
            here = {_GAP}
        if len(found) * len(here) > _MOST_ALTERNATIVES:
            here = {_GAP}
        found = {a + b for a, b in product(found, here)}
    return found


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, of which every match contains one set whole. Empty if a match need
    not contain any. Trigrams that just cover the literal text are enough."""
    clauses = {frozenset(run[min(i, len(run) - 3):][:3] for run in s.split(_GAP) if len(run) > 2 for i in range(0, len(run), 3))
               for s in _strings(_parser.parse(pattern))}
    return [] if frozenset() in clauses else sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``kinds``, the indexed rules whose trigrams the text contains."""
    wanted = [(f"{r.kind}/{i}", r.kind, gram, len(clause)) for r in rules
              for i, clause in enumerate(mandatory_trigrams(r.pattern)) for gram in sorted(clause)]
    clauses = docs.sparkSession.createDataFrame(wanted, "clause string, kind string, gram string, needed int")
    grams = [F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in sorted({w[2] for w in wanted})]
    postings = (docs.select("doc_id", F.lower("text").alias("lower"))
                .select("doc_id", F.explode(F.array_compact(F.array(*grams))).alias("gram")).distinct())
    return (postings.join(F.broadcast(clauses), "gram")
            .groupBy("doc_id", "clause", "kind", "needed").agg(F.count("*").alias("found")).filter("found = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: SecretRule, order: int) -> Column:
    """The rule's matches in ``text`` as (start, order, kind, end), in characters.

    What lies between the matches, and the matches, give the positions."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split("text", rule.pattern).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    span = "struct<start:bigint,rule:int,kind:string,end:bigint>"
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        new = F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        good = F.length(piece["value"]) >= rule.shortest
        return F.struct(end.alias("at"), F.when(good, F.concat(so_far["spans"], F.array(new.cast(span))))
                        .otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(pieces, first, add)["spans"]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` (doc_id, text, any others) with ``secrets``: start, rule, kind and end of every
    match, by start and then in the order of ``rules``. Matches of one rule do not overlap,
    those of different rules may. Null and empty texts have none; repeated rows are kept."""
    found = candidates(docs, rules).select(F.col("doc_id").alias("found_id"), "kinds")
    joined = (docs.select(F.struct("*").alias("document"))
              .join(found, F.col("document.doc_id").eqNullSafe(F.col("found_id")), "left")
              .select("document", "kinds", "document.text"))
    none = F.array().cast("array<struct<start:bigint,rule:int,kind:string,end:bigint>>")
    spans = []
    for order, rule in enumerate(rules):
        possible = F.array_contains("kinds", rule.kind) if mandatory_trigrams(rule.pattern) else F.col("text").rlike(rule.pattern)
        spans.append(F.when(possible, _spans(rule, order)).otherwise(none))
    return joined.select("document.*", F.array_sort(reduce(F.concat, spans)).alias("secrets"))


def redacted(text: Column, secrets: Column) -> Column:
    """``text`` with each stretch that ``secrets`` cover replaced by a mark."""
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def cut(start: Column, end: Column) -> Column:
        return F.substr(text, start.cast("int") + 1, F.greatest(end - start, F.lit(0)).cast("int"))

    def add(so_far: Column, s: Column) -> Column:
        fresh = F.concat(so_far["out"], cut(so_far["at"], s["start"]), F.lit(REDACTED))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= so_far["at"], fresh).otherwise(so_far["out"]).alias("out"))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, first, add, lambda r: F.concat(r["out"], cut(r["at"], F.length(text).cast("long")))))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and place of the secrets in all documents."""
    found = find_secrets(load(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(_count, BASE_KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
