"""Personal identifiers in texts: by their form, and by the words around them.

Mail addresses, IP addresses, card and phone numbers of standard form are
seeds. The words beside a seed are a lexical pattern ("call me on _"), and so
is the way it is written ("0000 0000 0000 0000"). A pattern is trusted when
most of the distinct values seen in it are known identifiers of one kind;
values in trusted patterns then count as known, which may bring in further
patterns. After a few rounds the trusted patterns mark identifiers that no
standard form covers, such as a phone number without its country code or a
card number with a mistyped digit. Patterns and values form a table that Spark joins and groups in
every round, so nothing is gathered in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagecast.llm import texts as tx
from usagecast.llm.frames import free_name
from usagecast.llm.storage import Workspace

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs this many known values of one kind, and known ones as this share of all its distinct values and one more.
SUPPORT, TRUST = 3, 0.5
ROUNDS = 4
#: Characters on each side of a value in which its context words are sought.
CONTEXT_CHARS = 48

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
#: What may be an identifier of another form: a word with an at sign, or five digits and more with few marks between.
_CANDIDATE = re.compile(r"(?<![^\s@<>()\[\]\"',;:])[^\s@<>()\[\]\"',;:]*+@[^\s@<>()\[\]\"',;:]++|[+(]?[0-9](?:[ ()./-]{0,3}[0-9])+")
_WORD, _DIGIT, _LETTERS = re.compile(r"[^\s]+"), re.compile("[0-9]"), re.compile(r"[^\W0-9_]+")

_SPAN = (T.StructType().add("rank", "integer").add("start", "long").add("end", "long").add("kind", "string")
         .add("learned", "boolean"))
_SEEN = (T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("value", "string")
         .add("patterns", T.ArrayType(T.StringType())))
_ARROW_SEEN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                                  ("patterns", pa.list_(pa.string()))]))
Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def standard_identifiers(text: str) -> list[Span]:
    """Identifiers of standard form as (kind, start, end), by kind as in KINDS and then by start."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        local = at - end - len(text[end:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append(("email", at - local, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    for match in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _candidates(text: str, known: list[Span]) -> Iterator[Span]:
    """Possible identifiers between the known ones, with an empty kind."""
    start = 0
    for _, low, high in [*sorted(known, key=lambda span: span[1]), ("", len(text), len(text))]:
        for match in _CANDIDATE.finditer(text, start, max(low, start)):
            a, b = match.span()
            b = a + len(match[0].rstrip(".!?"))
            inside = (a and (text[a - 1].isalnum() or text[a - 1] in "=-_@")) or (b < len(text) and (text[b].isalnum() or text[b] in "_@"))
            if not inside and ("@" in match[0] and b - a > 4 or len(_NOT_DIGITS.sub("", match[0])) >= 5):
                yield "", a, b
        start = max(start, high)


def _seen(text: str, span: Span) -> dict:
    """A value with its patterns: the two words before it, the word on each side, and how it is written.

    Patterns of words with an at sign and of numbers are kept apart.
    """
    kind, start, end = span
    before = ["^", "^", *_WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())][-2:]
    after = _WORD.findall(text[end:end + CONTEXT_CHARS].lower())[:1] or ["$"]
    value = text[start:end].lower()
    shape = "@" if "@" in value else "#"
    written = _DIGIT.sub("0", value if shape == "#" else _LETTERS.sub("a", value))
    value = value if shape == "@" else _NOT_DIGITS.sub("", value)
    patterns = [f"{before[0]} {before[1]} {shape}", f"{before[1]} {shape} {after[0]}", written]
    return {"kind": kind or None, "start": start, "end": end, "value": value, "patterns": patterns}


def _scan(docs: DataFrame, keep: list[str], name: str) -> DataFrame:
    """The kept columns and all seeds and candidates of each whole text in column `name`."""
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, T.ArrayType(_SEEN))])
    source = free_name(docs, "whole_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in tx.slices(batches, source):
            found = []
            for text in part.column(source).to_pylist():
                known = standard_identifiers(text) if text else []
                found.append([_seen(text, s) for s in [*known, *_candidates(text, known)]] if text else [])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, _ARROW_SEEN)], names=schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in keep), F.col("text").alias(source)).mapInArrow(run, schema)


def trusted_patterns(seen: DataFrame, work: Workspace, support: int = SUPPORT, trust: float = TRUST,
                     rounds: int = ROUNDS) -> DataFrame:
    """Patterns (pattern, kind, confidence) learnt from rows (pattern, value, kind; kind null if unknown).

    Each round weighs a pattern by the known values it surrounds, and then a
    value by the patterns that surround it. It ends early when a round finds
    no new value. Copies of a text count once, as only distinct values do.
    """
    pairs = work.store(seen.select("pattern", "value").distinct(), "pairs")
    sizes = work.store(pairs.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= support), "sizes")
    seeds = seen.where("kind is not null").select("value", "kind", F.lit(1.0).alias("weight")).distinct()
    known = work.store(seeds, "known-0")
    count = known.count()
    for step in range(1, rounds + 1):
        scores = (pairs.join(known, "value").groupBy("pattern", "kind").agg(F.sum("weight").alias("sum"), F.count("*").alias("hits"))
                  .where(F.col("hits") >= support).join(sizes, "pattern")
                  .withColumn("confidence", F.col("sum") / (F.col("size") + 1)).where(F.col("confidence") >= trust))
        patterns = work.store(scores.groupBy("pattern").agg(
            F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence")), f"patterns-{step}")
        found = pairs.join(patterns, "pattern").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("weight"))
        known = work.store(seeds.unionByName(found.join(seeds.select("value"), "value", "left_anti")), f"known-{step}")
        before, count = count, known.count()
        if count == before:
            break
    return patterns


def find_identifiers(docs: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns in `keep` (all by default) with the identifiers of each whole text, and the new column's name.

    The column lists structs (start, end, kind, learned) by kind as in KINDS
    and then by start, in code points with the end exclusive. `learned` marks
    those found by their context; they never overlap one of standard form.
    Null and empty texts have an empty list; repeated rows stay.
    """
    keep, work = docs.columns if keep is None else keep, Workspace(docs.sparkSession)
    name, row = free_name(docs, "identifiers"), free_name(docs, "row_number")
    scanned = work.store(_scan(docs, keep, name).withColumn(row, F.monotonically_increasing_id()), "scanned")
    seen = scanned.select(F.col(row).alias("row"), F.explode(name).alias("s")).select("row", "s.*").withColumn(
        "pattern", F.explode("patterns")).drop("patterns")
    patterns = trusted_patterns(seen, work)
    of_row, more = free_name(scanned, "of_row"), free_name(scanned, "learned")
    best = seen.where("kind is null").drop("kind").join(patterns, "pattern").groupBy("row", "start", "end").agg(
        F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    learned = best.groupBy(F.col("row").alias(of_row)).agg(F.collect_list(_span(F.struct("*"), True)).alias(more))
    standard = F.transform(F.filter(name, lambda s: s.kind.isNotNull()), lambda s: _span(s, False))
    spans = F.array_sort(F.concat(standard, F.coalesce(more, F.array().cast(T.ArrayType(_SPAN)))))
    rows = scanned.join(learned, F.col(row) == F.col(of_row), "left")
    return rows.select(*(F.col(f"`{c}`") for c in keep), F.transform(spans, lambda s: s.dropFields("rank")).alias(name)), name


def _span(s: Column, learned: bool) -> Column:
    """A span that sorts by its kind's place in KINDS and then by start."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), s.kind).cast("int")
    return F.struct(rank.alias("rank"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), F.lit(learned).alias("learned"))


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def identifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of every document: counts and checksum of those of standard form, and all spans."""
    rows, name = find_identifiers(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    standard = F.filter(name, lambda s: ~s.learned)
    kinds = F.transform(standard, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(_as_text(standard), 256).alias("base_sha256"), _as_text(F.col(name)).alias("spans"))
