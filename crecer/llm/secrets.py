"""Secrets in texts, with a ledger so that no text is scanned twice.

Every version of a text is a blob, named by the SHA-256 of its content.  The
ledger holds which blob was scanned under which rule version, and what was
found.  A scan takes only the pairs of blob and rule version that the ledger
lacks, once for up to ``COPIES`` documents that share the blob, and findings go to
all of them.  New rules, or a raised rule version, scan old blobs again for
just these rules.

A rule is a pattern whose matches are taken from left to right without overlap;
those whose value is too short are dropped.  Only built-in Spark functions run:
the text between matches and the matches themselves give the offsets, in
characters, ends exclusive.

Null texts scan as empty ones.  Each row gets its findings back, repeated rows too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.operators.ordering import broadcast_if_small
from crecer.plans.common import write_table
from crecer.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    kind: str
    version: int
    pattern: str
    value: int  # the pattern's group that is the secret; 0: the whole match
    least: int  # characters of a secret

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned credentials, cloud access keys and long hexadecimal keys.  For the last
#: two the least length stands in the pattern: a run is either long enough or not.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)
MASK = "[SECRET]"

SCANS = "blob string, rule string"
FINDINGS = "blob string, kind string, rule string, start bigint, end bigint"
SPANS = "array<struct<start: bigint, order: int, kind: string, end: bigint>>"
COPIES = 10_000  # documents that share one copy of their text
BLOB, PART, PARTS, TEXT, TODO, NO_TEXT = (f"_secrets_{name}" for name in ("blob", "part", "parts", "text", "todo", "no_text"))


def blob_name(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """For each match of a rule: the characters before it since the last, its own and its value's."""
    whole, value = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)) for group in (0, rule.value))
    found = F.transform(
        F.arrays_zip(F.split(text, rule.pattern, -1), whole, value),
        lambda match: F.struct(
            F.length(match["0"]).cast("long").alias("gap"),
            F.length(match["1"]).cast("long").alias("length"),
            (F.length(match["2"]) >= rule.least).alias("counts"),
        ),
    )
    found = F.slice(found, 1, F.size(found) - 1)  # after the last match there is only text
    span = lambda end, m: F.struct((end - m["length"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
    none = F.array().cast(SPANS)

    def place(done: Column, m: Column) -> Column:
        end = done["at"] + m["gap"] + m["length"]
        return F.struct(end.alias("at"), F.when(m["counts"], F.concat(done["spans"], F.array(span(end, m)))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, place, lambda done: done["spans"])).otherwise(none)


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table; empty before the first scan."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _known(spark: SparkSession, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Of each blob in the ledger, which rules it was scanned for, and what they found."""
    names = [r.name for r in rules]
    order = F.array_position(F.array(*(F.lit(n) for n in names)), F.col("rule")).cast("int")
    wanted = F.col("rule").isin(names)
    found = _ledger(spark, f"{ledger}/findings", FINDINGS).where(wanted).distinct()
    found = found.groupBy("blob").agg(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")).alias("old"))
    done = _ledger(spark, f"{ledger}/scans", SCANS).where(wanted).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    return done.join(found, "blob", "left").select(F.col("blob").alias(BLOB), "done", F.coalesce("old", F.array().cast(SPANS)).alias("old"))


def with_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, target: str = "secrets", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``target``: its text's findings by start, then as the rules are listed.

    ``ledger`` is a folder that other scans may share; it may not exist yet.  It is brought up to date.
    Only the columns in ``keep`` are returned with the findings, if given; texts not among them are not written.

    Texts are shuffled once, a copy for each blob, and meet the other columns of their
    documents there.  A blob of very many documents is dealt out in parts of about ``COPIES``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "secret-scan")
    others = [c for c in docs.columns if c not in ("text", target)]
    named = docs.withColumn(BLOB, blob_name(F.col("text")))
    copies = named.groupBy(BLOB).count().where(F.col("count") > COPIES)
    hot = write_table(copies.select(BLOB, F.ceil(F.col("count") / COPIES).alias(PARTS)), f"{folder}/frequent")
    hot, parts = broadcast_if_small(hot), F.coalesce(PARTS, F.lit(1))
    dealt = named.join(hot, BLOB, "left").withColumn(PART, F.pmod(F.xxhash64(F.lit(0), *others), parts))
    known = _known(spark, ledger, rules).join(hot, BLOB, "left")
    known = known.select(BLOB, F.explode(F.sequence(F.lit(0), parts - 1)).alias(PART), F.lit(None).cast("string").alias("text"), "done", "old")
    texts = dealt.select(BLOB, PART, F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumns({"done": F.lit(None).cast("array<string>"), "old": F.lit(None).cast(SPANS)}).unionAll(known)
    texts = texts.groupBy(BLOB, PART).agg(F.max("text").alias("text"), F.max("done").alias("done"), F.max("old").alias("old"))
    names = F.array(*(F.lit(r.name) for r in rules))
    todo = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
    new = [F.when(~F.coalesce(F.array_contains("done", r.name), F.lit(False)), _matches(F.col("text"), r, i)).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules, 1)]
    found = F.array_sort(F.concat(F.coalesce("old", F.array().cast(SPANS)), *new))
    scanned = texts.where("text is not null").select(BLOB, PART, F.col("text").alias(TEXT), todo.alias(TODO), found.alias(target))
    kept = [c for c in (docs.columns if keep is None else keep) if c != target]
    rows = dealt.select(*(c for c in kept if c != "text"), F.col("text").isNull().alias(NO_TEXT), BLOB, PART)
    joined = rows.join(scanned if "text" in kept else scanned.drop(TEXT), [BLOB, PART])
    joined = write_table(joined, f"{folder}/documents")
    fresh = joined.where(F.size(TODO) > 0).select(F.col(BLOB).alias("blob"), TODO, F.col(target).alias("found"))
    spans = fresh.select("blob", TODO, F.explode("found").alias("s")).select("blob", "s.kind", F.get(names, F.col("s.order") - 1).alias("rule"), "s.start", "s.end", TODO)
    # Findings first: a scan counts as done only once they are written.
    spans.where(F.array_contains(TODO, F.col("rule"))).drop(TODO).distinct().write.mode("append").parquet(f"{ledger}/findings")
    fresh.select("blob", F.explode(TODO).alias("rule")).distinct().write.mode("append").parquet(f"{ledger}/scans")
    text = F.when(~F.col(NO_TEXT), F.col(TEXT)).alias("text")
    return joined.select(*(text if c == "text" else c for c in kept), target)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``docs.text`` and return its findings:
    ``blob, kind, start, end``, one row per secret of a scanned blob."""
    with_secrets(docs.select("text"), ledger, rules, keep=[])
    wanted = F.col("rule").isin([r.name for r in rules])
    return _ledger(docs.sparkSession, f"{ledger}/findings", FINDINGS).where(wanted).select("blob", "kind", "start", "end").distinct()


def masked(text: str = "text", secrets: str = "secrets") -> Column:
    """The text with each secret, and what overlaps it, replaced by one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def add(done: Column, s: Column) -> Column:
        between = F.substring(F.col(text), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        longer = F.struct(F.concat(done["text"], between, F.lit(MASK)).alias("text"), s["end"].alias("at"))
        inside = F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at"))
        return F.when(s["start"] >= done["at"], longer).otherwise(inside)

    rest = lambda done: F.concat(done["text"], F.substring(F.col(text), (done["at"] + 1).cast("int"), F.length(F.col(text))))
    return F.when(F.size(secrets) == 0, F.col(text)).otherwise(F.aggregate(secrets, start, add, rest))


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    With the folder of a ``ledger`` that outlives the run, texts it knows are not scanned again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, ledger or new_run_dir(spark, "secret-ledger"), keep=["doc_id"])
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
