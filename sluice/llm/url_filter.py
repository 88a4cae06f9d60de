"""Allowing and blocking pages by their urls.

Rules name a host, with all its subdomains, and the start of a path; the longest
rule that fits decides. Pages that no rule covers are judged by path templates
learned from those that a rule does.

The paths of a host form a tree. A segment that many pages share is a branch of
its own; where there are many different segments with few pages each, such as
numbers and titles, they vary and share one branch ``*``. A page's template is
its way down that tree, like ``/en/*``, for as long as there are enough pages to
tell branches apart. The paths of all hosts together form one more tree.

Branches below one node are merged if a two-sample test finds no difference
between their shares of blocked pages, so that they are judged on more evidence.
A template is rejected if over half of its labelled pages are blocked. Few or no
labelled pages count together with ``WEIGHT`` pages of the node above, and so on
up to the top, where the tree of all hosts comes in (additive smoothing). A page
without evidence anywhere is allowed.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

RULES = {  # host and start of the path: verdict
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
LEAST = 5  # pages that a segment needs to be a branch, or as many as the root of the number of segments beside it
WEIGHT = 5.0  # labelled pages that the node above counts as
DIFFERENT = 1.96  # standard errors between the shares of branches that are not merged
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a url that is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    return F.coalesce(*(F.when(fits(r), r) for r in sorted(rules, key=lambda r: (-len(r), r))))


def templates(paths: DataFrame) -> DataFrame:
    """``tree``, ``path`` and the ``nodes`` on the path's way down the tree, from ``tree``, ``path`` and ``n`` pages.

    All trees grow one level at a time, until no node has ``LEAST`` pages with
    further segments. The last node is the path's template.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = paths.select("tree", "path", "n", segments.alias("segments"), F.array(F.lit("")).alias("nodes"),
                        (F.size(segments) > 0).alias("open"))
    level = 0
    while True:
        rows = rows.withColumn("node", F.element_at("nodes", -1)).withColumn("name", F.get("segments", F.lit(level))).checkpoint()
        going = rows.where("open")
        if going.isEmpty():
            return rows.select("tree", "path", "nodes")
        values = going.groupBy("tree", "node", "name").agg(F.sum("n").alias("pages"))
        nodes = values.groupBy("tree", "node").agg(F.count("*").alias("values"), F.sum("pages").alias("in_node")).where(
            F.col("in_node") >= LEAST)
        branches = values.where(F.col("pages") >= LEAST).join(nodes, ["tree", "node"]).where(
            F.col("pages") >= F.sqrt("values")).select("tree", "node", "name", F.lit(True).alias("branch"))
        joined = (rows.join(branches, ["tree", "node", "name"], "left")
                  .join(nodes.select("tree", "node", F.lit(True).alias("large")), ["tree", "node"], "left"))
        step = F.when(F.col("branch"), F.concat(F.lit("/"), "name")).when(F.col("large"), "/*").otherwise("/**")
        nodes_now = F.when(F.col("open"), F.concat("nodes", F.array(F.concat("node", step)))).otherwise(F.col("nodes"))
        level += 1
        rows = joined.select("tree", "path", "n", "segments", nodes_now.alias("nodes"),
                             (F.col("open") & F.coalesce("large", F.lit(False)) & (F.size("segments") > level)).alias("open"))


def merge_branches(branches: pd.DataFrame) -> pd.DataFrame:
    """The branches below one node, each with the labelled and blocked pages of all that it is merged with.

    In the order of their shares, a branch joins those before it unless their
    shares differ by ``DIFFERENT`` standard errors.
    """
    share = (branches["bad"] + 1) / (branches["known"] + 2)
    branches = branches.assign(share=share).sort_values(["share", "node"], ignore_index=True)
    group, known, bad = [], 0, 0
    for k, b in zip(branches["known"].tolist(), branches["bad"].tolist()):
        both = (bad + b + 1) / (known + k + 2)
        error = math.sqrt(both * (1 - both) * (1 / (known + 2) + 1 / (k + 2)))
        if known and (b + 1) / (k + 2) - (bad + 1) / (known + 2) < DIFFERENT * error:
            known, bad = known + k, bad + b
            group.append(group[-1])
        else:
            known, bad = k, b
            group.append(len(group))
    totals = branches.groupby(group)[["known", "bad"]].transform("sum")
    return branches.assign(known=totals["known"], bad=totals["bad"])[["tree", "node", "known", "bad"]]


def judge(pages: DataFrame) -> DataFrame:
    """``host``, ``path``, ``template`` and ``blocked_share`` for each different host and path of ``pages``.

    ``pages`` has ``host``, ``path`` and ``blocked``: true, false, or null where
    it isn't known. Without any known page the share is a half.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    counted = pages.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("blocked").alias("known"), F.count_if("blocked").alias("bad")).checkpoint()
    # A host's own tree is named '/' and the host, that of all hosts ''.
    own = counted.withColumn("tree", F.concat(F.lit("/"), "host")).drop("host")
    overall = counted.groupBy("path").agg(*(F.sum(c).alias(c) for c in ("n", "known", "bad"))).withColumn("tree", F.lit(""))
    paths = own.unionByName(overall)
    placed = templates(paths).join(paths, ["tree", "path"])
    leaves = placed.groupBy("tree", "nodes").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    steps = leaves.select("tree", "nodes", "known", "bad", F.posexplode("nodes").alias("level", "node")).withColumn(
        "above", F.get("nodes", F.col("level") - 1))
    evidence = steps.groupBy("tree", "above", "node").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    merged = evidence.where("known > 0").groupBy("tree", "above").applyInPandas(
        merge_branches, "tree string, node string, known long, bad long")
    # From the top down, the share at a node is (bad + WEIGHT * share above) / (known + WEIGHT): a + b * the share at the top.
    on_way = steps.select("tree", "nodes", "level", "node").join(merged, ["tree", "node"], "left")
    weighed = on_way.groupBy("tree", "nodes").agg(F.array_sort(F.collect_list(F.struct(
        "level", F.coalesce("known", F.lit(0)).alias("known"), F.coalesce("bad", F.lit(0)).alias("bad")))).alias("way"))
    line = F.aggregate("way", F.struct(F.lit(0.0).alias("a"), F.lit(1.0).alias("b")), lambda above, node: F.struct(
        ((node["bad"] + WEIGHT * above["a"]) / (node["known"] + WEIGHT)).alias("a"),
        (WEIGHT * above["b"] / (node["known"] + WEIGHT)).alias("b")))
    judged = placed.select("tree", "path", "nodes").join(weighed.select("tree", "nodes", line.alias("line")), ["tree", "nodes"])
    everywhere = judged.where("tree = ''").select("path", (F.col("line.a") + F.col("line.b") / 2).alias("top"))
    return (judged.where("tree <> ''").join(everywhere, "path")
            .select(F.substr("tree", F.lit(2)).alias("host"), "path", F.element_at("nodes", -1).alias("template"),
                    (F.col("line.a") + F.col("line.b") * F.col("top")).alias("blocked_share")))


def filter_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` of every row.

    ``rule`` is null where the template decides. Urls that are null or not urls
    have an empty host and path, and are judged like others. Repeated rows stay;
    an empty table gives an empty result.
    """
    host, path = split_url(F.col(f"`{url}`"))
    split = pages.select(F.col(f"`{page_id}`").alias("page_id"), host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))
    ruled = (split.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
             .withColumn("verdict", verdicts[F.col("rule")]))
    judged = judge(ruled.select("host", "path", (F.col("verdict") == "block").alias("blocked")))
    by_template = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return (ruled.join(judged, ["host", "path"])
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", by_template).alias("verdict"),
                    "template", "blocked_share"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
