"""Judging page addresses by host rules and by a tree of path templates.

Rules come first: a rule covers its host, all hosts below it and the paths
that start with its path, and the longest rule wins. Every other page is
judged by the template of its path. Per host, the paths form a tree; where a
place in the tree takes many values, those that hold few pages become the
wildcard ``*``. Pages with a known judgement and pages that a rule decides
serve as labels; where a page has both, the rule counts. Sibling branches
whose shares of blocked pages don't differ significantly are merged, and a
template is rejected if its share of blocked pages, smoothed by what the same
template shows on all hosts, is high. Pages of templates without evidence pass.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z in lower case; the path follows up to ``?``, ``#`` or the end.
Both are empty for a null address or one without ``://``; no rule covers
those. Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.llm.common import written
from fiscalpanel.operators.joins import broadcast_if_small

#: Levels of the tree; what follows them in a path counts as one more segment.
LEVELS = 8
#: A place with more values than this has variable segments, ...
MAX_VALUES = 4
#: ... which are the values with less than this share of its pages.
MIN_SHARE = 0.05
#: Weight of the evidence from other hosts, in pages.
SMOOTHING = 10.0
REJECTED_SHARE = 0.8
#: Two branches differ if their shares are so many standard errors apart.
DIFFERENT = 1.96


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of an address."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(known, parts, 2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers an address, or null."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        covered = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(covered, F.lit(rule)))
    return F.coalesce(*reversed(found))


def path_templates(paths: DataFrame) -> DataFrame:
    """Adds ``template`` to rows of distinct ``host`` and ``path`` with their number of pages ``n``."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", LEVELS + 1)
    tree = paths.withColumn("segments", segments).withColumn("template", F.lit(""))
    node = ["host", "template"]
    for level in range(LEVELS + 1):
        placed = tree.withColumn("value", F.get("segments", F.lit(level)))
        values = placed.filter("value is not null").groupBy(*node, "value").agg(F.sum("n").alias("pages"))
        # A large host has few places but many values, so small tables go to the values instead of both to one task.
        places = broadcast_if_small(values.groupBy(*node).agg(F.count("value").alias("values"), F.sum("pages").alias("all")))
        # The values that stay: every one of a small place, and at most 1 / MIN_SHARE of a large one.
        lasting = (
            values.join(places, node)
            .filter((F.col("values") <= MAX_VALUES) | (F.col("pages") >= MIN_SHARE * F.col("all")))
            .select(*node, "value", F.lit(True).alias("lasting"))
        )
        step = F.when(F.col("value").isNull(), "").when(F.col("lasting"), F.concat(F.lit("/"), "value")).otherwise("/*")
        tree = placed.join(broadcast_if_small(lasting), [*node, "value"], "left").withColumn("template", F.concat("template", step))
        tree = written(tree.drop("value", "lasting"), "path-tree")
        if tree.filter(F.size("segments") > level + 1).isEmpty():
            break
    return tree.drop("segments")


def rejected_templates(tree: DataFrame) -> DataFrame:
    """``host`` and ``template`` of all templates that are to be blocked."""
    counts = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    templates = tree.groupBy("host", "template").agg(*counts).filter("allowed + blocked > 0")
    everywhere = templates.groupBy("template").agg(F.sum("allowed").alias("allowed_all"), F.sum("blocked").alias("blocked_all"))
    share = F.col("blocked") / (F.col("allowed") + F.col("blocked"))
    parent = F.regexp_replace("template", "/[^/]*$", "")
    # Siblings by share: a place has at most MAX_VALUES or 1 / MIN_SHARE lasting values and a wildcard.
    siblings = Window.partitionBy("host", "parent").orderBy("share", "template")
    rows = templates.withColumn("parent", parent).withColumn("share", share)
    labelled = F.col("allowed") + F.col("blocked")
    pooled = (F.col("blocked") + F.lag("blocked").over(siblings)) / (labelled + F.lag(labelled).over(siblings))
    error = F.sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / F.lag(labelled).over(siblings)))
    apart = F.coalesce((F.col("share") - F.lag("share").over(siblings)) > DIFFERENT * error, F.lit(False))
    branches = rows.withColumn("apart", apart.cast("int")).withColumn("branch", F.sum("apart").over(siblings))
    merged = branches.groupBy("host", "parent", "branch").agg(*counts, F.collect_list("template").alias("templates"))
    each = merged.select("host", "allowed", "blocked", F.explode("templates").alias("template")).join(everywhere, "template")
    elsewhere = (F.col("blocked_all") + 0.5) / (F.col("allowed_all") + F.col("blocked_all") + 1)
    smoothed = (F.col("blocked") + SMOOTHING * elsewhere) / (labelled + SMOOTHING)
    return each.filter(smoothed >= REJECTED_SHARE).select("host", "template")


def judge(pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that covers the page, ``verdict`` and ``template``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. ``labels`` holds the ``page_id`` of judged pages and
    whether they are ``bad``; they are evidence for templates and don't decide their own page.
    """
    host, path = address(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    ruled = ruled.withColumn("by_rule", by_rule).withColumn("label", F.col("by_rule"))
    if labels is not None:
        judged = labels.groupBy("page_id").agg(F.when(F.max("bad"), "block").otherwise("allow").alias("judgement"))
        ruled = ruled.join(judged, "page_id", "left").withColumn("label", F.coalesce("by_rule", "judgement"))
    rows = written(ruled, "addresses")
    number = lambda verdict: F.count(F.when(F.col("label") == verdict, 1))
    paths = rows.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), number("allow").alias("allowed"), number("block").alias("blocked")
    )
    tree = path_templates(paths)
    rejected = written(rejected_templates(tree).withColumn("rejected", F.lit("block")), "rejected-templates")
    judged = tree.join(broadcast_if_small(rejected), ["host", "template"], "left")
    return rows.join(judged.select("host", "path", "template", "rejected"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "rejected", F.lit("allow")).alias("verdict"), "template"
    )
