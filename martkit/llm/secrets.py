"""Secret scans over versioned texts, by an incremental ledger of contents.

Every version of a file or document is a row with a path and a text. Texts are addressed by
their SHA-256 digest, and a ledger on shared storage records which rule versions have
scanned which content and what they found. A scan reads only contents, or rules, that the
ledger lacks: copies and unchanged files cost nothing, and a changed rule rescans alone.
Findings are then joined back to every path that holds the content.

All steps are DataFrame expressions. A span is (kind, start, end): code points from the
text's start, end exclusive. Spans of one rule never overlap.

Odd input: a NULL text counts as empty; an empty text has no findings. Repeated rows each
get the findings. An empty table gives an empty result and adds nothing to the ledger.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import unused_name
from martkit.session import checkpoint_dir, path_exists, read_table

SPAN = "struct<kind: string, start: bigint, end: bigint>"
SPANS = f"array<{SPAN}>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if ``group`` has ``least`` characters or more.

    ``anchor`` is a text that every match holds; contents without it are passed over.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    anchor: str = ""

    @property
    def version(self) -> str:
        """Changes whenever the rule would find something else."""
        parts = (self.kind, self.pattern, str(self.group), str(self.least), self.anchor)
        return hashlib.sha256("\0".join(parts).encode()).hexdigest()[:12]


# Kinds that every scan reports, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", anchor="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# A private key runs to its END line. If there is none before the next block, it runs over its
# headers and lines of base64, which may be quoted, joined by blanks or parted by a written \n.
_KEY_LINES = (r"(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+"
              r"(?:(?:\s|\\[nr]|[\"'+,>#*])*+[A-Za-z0-9+/]{20,}+={0,2}+)*+"
              r"(?:[\x20\t\"'+,>#*]*+(?:\\r|\r)?+(?:\\n|\n)[\x20\t\"'+,>#*]*+"
              r"[A-Za-z0-9+/]++={0,2}+(?=[\x20\t\"',;]*+(?:\\[nr]|[\r\n]|$)))?+")
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
                        r"(?>[\s\S]*?-----(?=BEGIN\x20|END\x20))END [A-Z ]*PRIVATE KEY-----|"
                        + _KEY_LINES + ")", anchor="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
         anchor="eyJ"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}", anchor="_"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", anchor="xox"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]++:[^\s/:@]++@",
         anchor="://"),
)
RULES = BASE_RULES + MORE_RULES


# Items of a long array that are walked through at a time.
_STRIDE = 100


def _walk(items: Column, kind: str, step: Callable[[Column, Column, Column], tuple[Column, Column]],
          prepare: Callable[[Column, Column], Column] = lambda at, part: F.lit(None)) -> Column:
    """Go through an array with a running position; returns a struct (at, out).

    ``step(at, item, prepared)`` gives the next position and an array of ``kind`` to add to
    ``out``. Adding to an array copies it, so results are collected for short stretches and put
    together once. ``prepare(at, part)`` is computed once for each stretch.
    """
    empty = F.array().cast(f"array<{kind}>")

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        # As an array's only element it is computed once, however often it is used.
        return F.transform(F.array(value), use)[0]

    def through(part: Column, at: Column, prepared: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            after, found = step(state["at"], item, prepared)
            return F.struct(after.alias("at"), F.concat(state["out"], found).alias("out"))
        return F.aggregate(part, F.struct(at.alias("at"), empty.alias("out")), add)

    def stretch(all_items: Column) -> Callable[[Column, Column], Column]:
        def go(state: Column, start: Column) -> Column:
            found = once(F.slice(all_items, start, _STRIDE), lambda part: once(
                prepare(state["at"], part), lambda p: through(part, state["at"], p)))
            return once(found, lambda f: F.struct(
                f["at"].alias("at"), F.concat(state["out"], F.array(f["out"])).alias("out")))
        return go

    def whole(all_items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(_STRIDE))
        first = F.struct(F.lit(0).cast("bigint").alias("at"),
                         F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(starts, first, stretch(all_items), lambda s: F.struct(
            s["at"].alias("at"), F.flatten(s["out"]).alias("out")))

    return once(items, whole)


def _find(rule: Rule, text: Column) -> Column:
    """All spans of one rule: what lies between the matches gives their positions."""
    empty = F.array().cast(SPANS)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)

    def step(at: Column, pair: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        value = pair["match"] if not rule.group else F.regexp_extract(
            pair["match"], rule.pattern, rule.group)
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.coalesce(end, start), F.when(F.length(value) >= rule.least,
                                              F.array(span)).otherwise(empty)

    found = _walk(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), SPAN, step)["out"]
    has_match = text.rlike(rule.pattern)
    if rule.anchor:
        has_match = text.contains(rule.anchor) & has_match
    return F.when(has_match, found).otherwise(empty)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    if not path_exists(spark, ledger_dir):
        return None
    return spark.read.parquet(ledger_dir)


def scan_new(docs: DataFrame, ledger_dir: str, text_col: str = "text",
             rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents and rule versions that the ledger lacks, and add them to it.

    A ledger row is (blob, scanned, findings): the content's digest, the versions of the
    rules that scanned it in one run, and each version's spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    wanted = F.array(*[F.lit(r.version) for r in rules])
    blobs = docs.select(_digest(text).alias("blob"), text.alias("text"))
    known = _ledger(docs.sparkSession, ledger_dir)
    if known is None:
        new = blobs.withColumn("missing", wanted)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        missing = F.when(F.col("seen").isNull(), wanted).otherwise(
            F.array_except(wanted, F.col("seen")))
        new = (blobs.join(seen, "blob", "left").select("blob", "text", missing.alias("missing"))
               .where(F.size("missing") > 0))
    new = new.groupBy("blob").agg(F.first("text").alias("text"),
                                  F.first("missing").alias("missing"))
    findings = F.array(*[
        F.struct(F.lit(r.version).alias("rule"),
                 F.when(F.array_contains("missing", r.version), _find(r, F.col("text")))
                 .alias("spans")) for r in rules])
    rows = new.select("blob", F.col("missing").alias("scanned"),
                      F.filter(findings, lambda f: F.size(f["spans"]) > 0).alias("findings"))
    rows.write.mode("append").parquet(ledger_dir)


def ledger_spans(spark: SparkSession, ledger_dir: str,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans) for every content in which one of the rules, as they are now, found
    something; spans are in the order of their starts, then of the rules."""
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    current = [r.version for r in rules]
    found = (_ledger(spark, ledger_dir).where(F.size("findings") > 0)
             .select("blob", F.explode("findings").alias("f"))
             .where(F.col("f.rule").isin(current)).select("blob", "f.rule", "f.spans")
             .groupBy("blob", "rule").agg(F.first("spans").alias("spans"))
             .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    keyed = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return found.select("blob", F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        .alias("spans"))


def find_secrets(docs: DataFrame, ledger_dir: str, text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES, out_col: str = "spans") -> DataFrame:
    """``docs`` with a column ``out_col``: the secrets in each row's text, maybe none.

    Brings the ledger up to date first.
    """
    spark = docs.sparkSession
    if docs.isEmpty():
        return docs.withColumn(out_col, F.array().cast(SPANS))
    scan_new(docs, ledger_dir, text_col, rules)
    found = ledger_spans(spark, ledger_dir, rules).select(F.col("blob").alias("_blob"),
                                                          F.col("spans").alias("_spans"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_blob", _digest(text)).join(found, "_blob", "left")
    return rows.select(*[F.col(c) for c in docs.columns if c != out_col],
                       F.coalesce("_spans", F.array().cast(SPANS)).alias(out_col))


def new_ledger_dir(spark: SparkSession) -> str:
    """A folder on shared storage for a ledger that starts empty."""
    return f"{checkpoint_dir(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    def near(at: Column, part: Column) -> Column:
        # Taking a piece of a text reads all of it: this is the text around one stretch of spans.
        end = F.array_max(F.transform(part, lambda s: s["end"]))
        return F.struct(at.alias("from"), F.substring(text, at + 1, end - at).alias("text"))

    def step(at: Column, span: Column, near: Column) -> tuple[Column, Column]:
        gap = F.substring(near["text"], at - near["from"] + 1, span["start"] - at)
        return F.greatest(at, span["end"]), F.when(
            span["start"] >= at, F.array(gap, F.lit(mark))).otherwise(F.array().cast("array<string>"))

    hidden = F.transform(F.array(_walk(spans, "string", step, near)), lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))[0]
    return F.when(F.size(spans) == 0, text).otherwise(hidden)


def redact_secrets(docs: DataFrame, ledger_dir: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by a mark."""
    spans = unused_name(docs, "spans")
    found = find_secrets(docs, ledger_dir, text_col, out_col=spans)
    hidden = redact(F.col(text_col), F.col(spans))
    return found.select(*[hidden.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts by base kind, all spans, and a digest of the base
    spans that shows at once whether two scans agree. Starts with an empty ledger."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, new_ledger_dir(spark)).select("doc_id", "spans")
    kinds = [r.kind for r in BASE_RULES]
    counts = [F.size(_of_kind([k])).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind(kinds)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
