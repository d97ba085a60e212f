"""URL filters: explicit rules, and a tree of path templates that extends them.

Rules decide the hosts and paths they name. Other URLs are judged by their
neighbours: per host, paths form a tree of segments in which segments whose labels
look like their siblings', or are too few to tell (ids, page names), share one wildcard
branch. A branch's purity is the share of bad URLs among its labelled ones, smoothed
towards the branch above it, and URLs in branches of high purity are rejected. Labels
may come from anywhere; by default the URLs that rules decide are the labelled ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import fold_case
from tessera.llm.tables import written
from tessera.sources.files import read_table


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    prefix: str  # a host and the beginning of a path, as in "example.org/en/"


RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]

# A segment keeps a branch of its own if its labels differ from its siblings' by so many
# standard errors, and more where many siblings are compared.
MIN_DEVIATION = 2.0
# Each branch starts from its parent's purity, as if that many URLs had shown it.
PRIOR_URLS = 10.0
REJECT_PURITY = 0.9


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return fold_case(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """(verdict, prefix) of the longest rule that fits, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict: string, prefix: string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        name, slash, rest = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.prefix).alias("prefix"))).otherwise(found)
    return found


def _evidence() -> Column:
    """How far a segment's labels are from its siblings', as a squared number of standard errors.

    This is the likelihood ratio of the segment's own share of bad URLs to its parent's,
    which also holds for a few labels and for very small shares.
    """
    rate = F.col("all_bad") / F.col("all_labelled")
    gain = lambda n, expected: F.when(n > 0, n * F.ln(n / expected)).otherwise(0.0)
    good = F.col("labelled") - F.col("bad")
    return 2 * (gain(F.col("bad"), F.col("labelled") * rate) + gain(good, F.col("labelled") * (1 - rate)))


def _judge_settled(rows: DataFrame) -> DataFrame:
    """Follows URLs to their last segment below branches whose labels all agree.

    No segment there can differ from its siblings, so each further level is one
    wildcard, whose purity depends only on how many labelled URLs reach it.
    """
    lengths = rows.groupBy("template", "_left").agg(F.count("bad").alias("labelled"), F.max("bad").alias("bad"))
    reached = lengths.groupBy("template").agg(
        F.collect_list(F.struct("_left", "labelled")).alias("_lengths"),
        F.coalesce(F.max("bad").cast("double"), F.lit(0.0)).alias("_label"),
    )
    weight = F.expr(
        f"""aggregate(IF(_left > 0, sequence(1, _left), array()), 1D, (w, level) -> w * {PRIOR_URLS}D / ({PRIOR_URLS}D +
        aggregate(_lengths, 0L, (n, x) -> n + IF(x._left >= level, x.labelled, 0L))))"""
    )
    weights = lengths.join(reached, "template").select("template", "_left", "_label", weight.alias("_weight"))
    return rows.join(weights, ["template", "_left"]).withColumns(
        {
            "purity": F.col("_label") + (F.col("purity") - F.col("_label")) * F.col("_weight"),
            "template": F.concat("template", F.repeat(F.lit("/*"), F.col("_left"))),
        }
    ).drop("_label", "_weight")


def judge_by_template(urls: DataFrame) -> DataFrame:
    """Adds ``template`` and ``purity`` to rows of (host, path, bad).

    ``bad`` is true, false, or null where the URL has no label. ``template`` is the
    host and the path with ``*`` for each generalised segment; ``purity`` lies between
    0 and 1. Without any label it is 0.

    Each level counts a branch once per task before the shuffle, so a host with a
    large share of all URLs is no burden. Levels end where no branch has both good and
    bad URLs; what lies below is judged in one step, however long the paths are.
    """
    bad = F.coalesce(F.avg(F.col("bad").cast("double")), F.lit(0.0))
    overall = urls.agg(bad).first()[0]
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    template = F.coalesce("host", F.lit(""))
    rows = urls.withColumns({"_segments": segments, "template": template, "purity": F.lit(overall)})
    settled, depth = [], 0
    while True:
        # Level 0 is the host itself; deeper levels look at one more path segment each.
        rows = rows.withColumn("_segment", F.get("_segments", F.lit(depth - 1)) if depth else F.lit(""))
        children = rows.groupBy("template", "_segment").agg(
            F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"), F.first("purity").alias("above")
        )
        nodes = children.groupBy("template").agg(
            F.sum("labelled").alias("all_labelled"),
            F.sum("bad").alias("all_bad"),
            F.count_if(F.col("labelled") > 0).alias("siblings"),
        )
        # The more siblings there are, the further one of them is off by chance.
        needed = MIN_DEVIATION**2 + 2 * F.ln("siblings")
        own = (F.col("labelled") > 0) & (_evidence() > needed) if depth else F.lit(True)
        placed = children.join(nodes, "template").withColumn("_branch", F.when(own, F.col("_segment")).otherwise("*"))
        branches = placed.groupBy("template", "_branch").agg(
            ((F.sum("bad") + PRIOR_URLS * F.first("above")) / (F.sum("labelled") + PRIOR_URLS)).alias("_purity"),
            ((F.sum("bad") > 0) & (F.sum("bad") < F.sum("labelled"))).alias("_mixed"),
        )
        chosen = placed.select("template", "_segment", "_branch").join(branches, ["template", "_branch"])
        moved = rows.join(chosen, ["template", "_segment"]).withColumns(
            {
                "purity": F.col("_purity"),
                "template": F.concat_ws("/", "template", "_branch") if depth else F.col("template"),
                "_left": F.coalesce(F.size("_segments"), F.lit(0)) - depth,
            }
        )
        moved = written(moved.select(*urls.columns, "_segments", "template", "purity", "_left", "_mixed"), "url-templates")
        onward = F.col("_mixed") & (F.col("_left") > 0)
        settled.append(moved.filter(~onward))
        rows, depth = moved.filter(onward).drop("_left", "_mixed"), depth + 1
        if rows.isEmpty():
            break
    ended = settled[0]
    for more in settled[1:]:
        ended = ended.unionAll(more)
    last = ended.filter("_mixed").unionAll(_judge_settled(ended.filter("NOT _mixed")).select(ended.columns))
    return last.drop("_segments", "_left", "_mixed")


def filter_urls(pages: DataFrame, url_col: str = "url", rules: list[Rule] = RULES) -> DataFrame:
    """The verdict on every row's URL.

    Returns ``page`` (a struct of the row's columns), ``host``, ``path``, the
    ``rule`` that decided or null, ``verdict`` (allow or block), and the URL's
    ``template`` with its ``purity``. A null URL or one without ``://`` has an empty
    host and path, which no rule fits.
    """
    url = F.col(f"`{url_col}`")
    urls = pages.select(F.struct("*").alias("page"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = urls.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
    judged = judge_by_template(urls.withColumn("bad", F.col("_rule.verdict") == "block"))
    guess = F.when(F.col("purity") >= REJECT_PURITY, "block").otherwise("allow")
    return judged.select(
        "page", "host", "path", F.col("_rule.prefix").alias("rule"),
        F.coalesce("_rule.verdict", guess).alias("verdict"), "template", "purity",
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    judged = filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "template", "purity")
