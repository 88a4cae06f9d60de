"""Secrets in texts, found once per distinct content.

Every text is a blob named by the SHA-256 of its content. A ledger remembers
which rules, in which version, have scanned which blob, and what they found. A
run scans only the pairs of blob and rule version that the ledger lacks, adds
them, and joins the findings back to every path that holds a blob. Raising a
rule's version makes later runs scan with that rule again, and no other.

The ledger is a Parquet folder to which each run appends; a run that is cut off
leaves it as it was. Everything is DataFrame functions; texts are moved once, to
bring copies together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import work_dir
from sluice.sources.tables import read_table

SPANS = "array<struct<start:bigint,rule:string,stop:bigint>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"  # a row: what one run found in a blob, and by which rules
MARK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


KEY_BREAK = r"""[\s\\"'+,#>*|]*+"""  # what parts a key's lines, also where it is quoted, indented or in a string
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{KEY_BREAK}[nr]?(?:Proc-Type|DEK-Info): ?[^\s\\]++)*+"
    rf"(?:{KEY_BREAK}[A-Za-z0-9+/=]{{40,}}+)*+"
    # The rest up to the END line; without one, a last line that is shorter.
    r"""(?:[A-Za-z0-9+/=\s\\"',#>*|]*+-----END [A-Z ]*PRIVATE KEY-----"""
    r"""|(?:\r?\n|\\n)[ \t]*+[A-Za-z0-9+/]++=*+(?=[ \t]*+(?:[\r\n\\"']|\z)))?""")
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("service_token", "gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"),
)
BASE = ("assign", "access", "hex")
GROUP = 200  # secrets covered between two copies of a text


def blob_name(text: str) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """The rule's matches in ``text``: what lies before each since the last one, its length, and its group's."""
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
    return F.arrays_zip(
        F.slice(F.transform(F.split("text", rule.pattern), F.length), 1, F.size(whole)).alias("gap"),
        F.transform(whole, F.length).alias("size"), F.transform(value, F.length).alias("value"))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blob``, ``text`` and ``todo``, the names of the rules to scan the blob with.

    The places of the matches are running sums of lengths, taken over rows, so
    that a text with very many matches costs no more for each.
    """
    found = F.array_compact(F.array(*(
        F.when(F.array_contains("todo", r.name) & F.col("text").rlike(r.pattern),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.least).alias("least"), _matches(r).alias("matches")))
        for r in rules)))
    each = (blobs.select("blob", "todo", F.explode_outer(found).alias("f"))
            .select("blob", "todo", "f.rule", "f.least", F.posexplode_outer("f.matches").alias("k", "m")))
    so_far = Window.partitionBy("blob", "rule").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("m.gap").cast("bigint") + F.col("m.size")).over(so_far)
    span = F.struct((F.col("stop") - F.col("m.size")).alias("start"), "rule", "stop")
    return (each.withColumn("stop", stop).groupBy("blob")
            .agg(F.first("todo").alias("rules"),
                 F.collect_list(F.when(F.col("m.value") >= F.col("least"), span)).cast(SPANS).alias("spans")))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What earlier runs have scanned; empty if there was none. Any other read error stops the job."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(versions: DataFrame, ledger_dir: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of the blobs in ``versions``, and append it."""
    seen = (read_ledger(versions.sparkSession, ledger_dir).groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen")))
    wanted = F.array(*(F.lit(r.name) for r in rules))
    unseen = (versions.select(blob_name(text).alias("blob"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
              .dropDuplicates(["blob"]).join(seen, "blob", "left")
              .withColumn("todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("todo") > 0))
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger_dir)


def find_secrets(versions: DataFrame, ledger_dir: str, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 secrets: str = "secrets") -> DataFrame:
    """``versions`` with an array of the secrets in ``text``: start, kind and stop, in code points, stop exclusive.

    They are sorted by start, then by the order of ``rules``. Null and empty
    texts hold none; repeated rows get the same findings; an empty table gives an
    empty result. A column of ``versions`` named like the new one is replaced.
    """
    update_ledger(versions, ledger_dir, text, rules)
    names = F.array(*(F.lit(r.name) for r in rules))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    known = F.filter("spans", lambda s: F.array_contains(names, s["rule"]))
    ordered = F.sort_array(F.transform(F.array_distinct(F.flatten(F.collect_list(known))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["rule"]).alias("rank"), s["stop"].alias("stop"))))
    found = (read_ledger(versions.sparkSession, ledger_dir).where(F.size("spans") > 0).groupBy("blob")
             .agg(ordered.alias("found")))
    listed = F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), F.element_at(kinds, s["rank"].cast("int")).alias("kind"), s["stop"].alias("stop")))
    none = F.array().cast("array<struct<start:bigint,kind:string,stop:bigint>>")
    rows = versions.select(F.struct(*(F.col(f"`{c}`") for c in versions.columns if c != secrets)).alias("row"),
                           blob_name(text).alias("blob"))
    return rows.join(found, "blob", "left").select("row.*", F.coalesce(listed, none).alias(secrets))


def redacted(text: Column, secrets: Column, mark: str = MARK) -> Column:
    """``text`` with a mark in place of each stretch that the sorted ``secrets`` cover.

    Cutting a string counts its characters from the start, so the text is cut as
    UTF-32, where each takes four bytes. The parts are joined in groups; a long text
    with very many secrets is not copied once for each.
    """
    def covered(wide: Column) -> Column:
        def part(start: Column, stop: Column) -> Column:
            return F.substring(wide, (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int"))

        def cover(done: Column, s: Column) -> Column:
            gap = F.when(s["start"] >= done["at"], F.concat(part(done["at"], s["start"]), F.encode(F.lit(mark), "UTF-32")))
            return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["out"], F.coalesce(gap, nothing)).alias("out"))

        def cover_group(done: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(secrets, first, GROUP), F.struct(done["at"].alias("at"), nothing.alias("out")), cover)
            return F.struct(own["at"].alias("at"), F.concat(done["out"], own["out"]).alias("out"))

        nothing = F.lit(b"")
        start = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("out"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(secrets), F.lit(1)), F.lit(GROUP))
        return F.aggregate(firsts, start, cover_group,
                           lambda done: F.concat(done["out"], part(done["at"], F.octet_length(wide) / 4)))

    once = F.transform(F.array(F.encode(text, "UTF-32")), covered)  # encodes the text once, not for each secret
    return F.when(F.size(secrets) == 0, text).otherwise(F.decode(once[0], "UTF-32"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans as text.

    With the ``ledger_dir`` of an earlier run, only texts and rules that are new since then are scanned.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, ledger_dir or work_dir(spark, "secret_ledger")).drop("text")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = (F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("bigint").alias(f"n_{kind}") for kind in BASE)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
