"""Secret scans over an incremental ledger of blobs.

Every version of a file is addressed by the SHA-256 of its content. A ledger
table remembers which rule versions have scanned which blob and what they found,
so a scan reads only unseen pairs of blob and rule version. Findings are then
joined back to every path that holds the blob.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.llm.tables import join_spread, read_corpus, saved
from recipedeck.session import table_dir
from recipedeck.sources.store import exists, folder_key


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least_chars`` characters.

    A text that holds none of ``needs`` (in lower case) cannot match and is not searched.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1
    needs: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return sha256(repr((self.kind, self.pattern, self.group, self.least_chars)).encode()).hexdigest()


#: The rules every scan reports on; their order breaks ties between spans.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]{14,}", needs=("akia",)),
    Rule("hex", r"[0-9a-f]{16,}"),
)
_TOKEN = "[A-Za-z0-9_-]"
#: Credentials with a form of their own. A web token is looked for once in each run of its
#: characters, and only where two more runs follow: long runs would take quadratic time else.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", needs=("private key",)),
    Rule("bearer", r"(?ai:bearer) +([A-Za-z0-9._~+/-]{20,}=*)", needs=("bearer",)),
    Rule("json_web_token", rf"(?<!{_TOKEN})(?={_TOKEN}++\.{_TOKEN}{{10,}}+\.{_TOKEN})"
                           rf"{_TOKEN}*?eyJ{_TOKEN}{{10,}}\.{_TOKEN}+\.{_TOKEN}+", needs=("eyj",)),
)
RULES = BASE_RULES + TOKEN_RULES

#: So many unread blobs a task are joined by hash; more are sorted, which can spill.
MAX_HASHED_BLOBS = 500_000

_SPANS = "array<struct<start: int, kind_order: int, end: int, kind: string>>"
_LEDGER = f"blob string, rule_versions array<string>, spans {_SPANS}"


def find_secrets(text: str, rules: tuple[Rule, ...]) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by rule and then by place."""
    found, lowered = [], text.lower()
    for rule in rules:
        if rule.needs and not any(word in lowered for word in rule.needs):
            continue
        found += [(match.start(), match.end(), rule.kind) for match in re.finditer(rule.pattern, text)
                  if len(match[rule.group]) >= rule.least_chars]
    return found


def _scan(pending: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan ``pending(blob, text, unseen)`` with the rules whose numbers are listed in ``unseen``."""
    versions = F.array(*[F.lit(rule.version) for rule in rules])

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array, unseen: pa.Array) -> pa.Array:
        order = {rule.kind: place for place, rule in enumerate(rules)}
        return pa.array([
            [{"start": start, "kind_order": order[kind], "end": end, "kind": kind}
             for start, end, kind in find_secrets(
                 text.as_py() or "", tuple(rules[number] for number in numbers.as_py()))]
            for text, numbers in zip(texts, unseen)],
            pa.list_(pa.struct([("start", pa.int32()), ("kind_order", pa.int32()),
                                ("end", pa.int32()), ("kind", pa.string())])))

    return pending.select("blob", F.transform("unseen", lambda number: F.get(versions, number)).alias("rule_versions"),
                          spans("text", "unseen").alias("spans"))


def scan_versions(files: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in ``files(path, text)``, one row per distinct path and content.

    Adds what it scans to the ledger in ``ledger_dir``; a scan that stopped
    midway is taken up where it was. Null texts count as empty. Returns path,
    blob and spans, ordered by start and then by rule. One path may have many
    versions, and one blob many paths: a blob is read once, at its least path.
    """
    spark = files.sparkSession
    named = files.select("path", F.coalesce("text", F.lit("")).alias("text"))
    blob = F.sha2("text", 256)
    paths = saved(named.select("path", blob.alias("blob")).distinct())
    if exists(spark, ledger_dir):
        ledger = spark.read.schema(_LEDGER).parquet(ledger_dir)
    else:
        ledger = spark.createDataFrame([], _LEDGER)
    seen = ledger.select("blob", F.explode("rule_versions").alias("version")).groupBy("blob").agg(
        F.collect_set("version").alias("seen"))
    unseen = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.array_contains("seen", rule.version), F.lit(False)), F.lit(number))
        for number, rule in enumerate(rules)]))
    pending = (paths.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
               .select(F.struct("path", "blob").alias("key"), unseen.alias("unseen"))
               .where(F.size("unseen") > 0))
    if pending.count() <= MAX_HASHED_BLOBS * int(spark.conf.get("spark.sql.shuffle.partitions")):
        pending = pending.hint("shuffle_hash")
    texts = named.select(F.struct("path", blob.alias("blob")).alias("key"), "text")
    unread = texts.join(pending, "key").select("key.blob", "text", "unseen")
    _scan(unread, rules).write.mode("append").parquet(ledger_dir)

    current = spark.read.schema(_LEDGER).parquet(ledger_dir)
    kinds = [rule.kind for rule in rules]
    # Rows with equal paths and contents are scanned alike, so their spans are the same.
    found = (current.select("blob", F.explode("spans").alias("span")).where(F.col("span.kind").isin(kinds))
             .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")))
    return paths.join(found, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def ledger_dir(spark: SparkSession, base_dir: str) -> str:
    """The ledger kept for a folder of tables, in the shared store."""
    return table_dir(spark, "llm", "secret-ledger", folder_key(base_dir))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the base rules' finds, and all places.

    The ledger stays, so the next run scans only texts and rules that are new.
    """
    docs = read_corpus(spark, base_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, ledger_dir(spark, base_dir))
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    count = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{rule.kind}')) as long) as n_{rule.kind}")
             for rule in BASE_RULES]
    return found.select(F.col("path").alias("doc_id"), *count,
                        F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, ledger_dir: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret in their texts.

    A text without secrets stays as it is, and a null text stays null.
    """
    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for text, found in zip(texts, spans):
            text, kept, end = text.as_py(), [], 0
            for span in found.as_py() or ():
                if span["start"] >= end:
                    kept += [text[end:span["start"]], mask]
                end = max(end, span["end"])
            results.append("".join([*kept, text[end:]]) if kept else text)
        return pa.array(results, pa.string())

    files = docs.select(F.col("doc_id").alias("path"), "text")
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = (scan_versions(files, ledger_dir).where(F.size("spans") > 0)
             .groupBy("blob").agg(F.first("spans").alias("spans")))
    texts = docs.select("doc_id", blob.alias("blob"), F.struct(*docs.columns).alias("row"))
    rows = (join_spread(texts, found, ["blob"], "doc_id", "left")
            .select("row", F.when(F.col("spans").isNull(), F.col("row.text"))
                    .otherwise(masked("row.text", "spans")).alias("text")))
    return rows.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name)
                         for name in docs.columns])
