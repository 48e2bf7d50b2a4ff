"""URL verdicts from explicit rules and, where none fits, from a tree of path templates.

Per host, path segments that vary from page to page become wildcards, so that its paths fall
into a few templates. Pages that a rule has judged serve as labels. Sibling branches whose
labels don't differ beyond chance are merged, and a template is rejected when the smoothed
share of accepted pages in it is low. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import read_table, set_aside

#: Host and start of path, with the verdict for the pages below; the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
#: A segment stays literal with so many pages and such a share of the pages of its host.
LITERAL_PAGES, LITERAL_SHARE = 5, 0.02
#: Standard errors by which the accepted shares of two branches must differ to stay apart.
APART = 2.0
#: Labelled pages that a template's prior weighs as much as.
PRIOR_PAGES = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        below = (host == domain) | host.endswith("." + domain)
        found = F.when(below & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def literal_segments(pages: DataFrame) -> DataFrame:
    """Per host, the path segments common enough to stay literal, as ``position:segment``.

    The share bounds their number for every position, however many pages a host has.
    """
    parts = pages.select("host", F.posexplode(F.split("path", "/")).alias("position", "segment"))
    of_position = parts.groupBy("host", "position").agg(F.count("*").alias("all_pages"))
    common = (parts.groupBy("host", "position", "segment").agg(F.count("*").alias("pages"))
              .where(F.col("pages") >= LITERAL_PAGES).join(of_position, ["host", "position"])
              .where(F.col("pages") >= LITERAL_SHARE * F.col("all_pages")))
    named = F.concat_ws(":", F.col("position").cast("string"), "segment")
    return common.groupBy("host").agg(F.collect_list(named).alias("literals"))


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``: the path with every segment that varies on its host replaced by ``*``."""
    literals = F.coalesce("literals", F.array().cast("array<string>"))

    def shown(segment: Column, position: Column) -> Column:
        named = F.concat_ws(":", position.cast("string"), segment)
        return F.when(F.array_contains(literals, named) | (segment == ""), segment).otherwise("*")

    segments = F.transform(F.split("path", "/"), shown)
    return (pages.join(literal_segments(pages), "host", "left")
            .withColumn("template", F.array_join(segments, "/")).drop("literals"))


def template_verdicts(pages: DataFrame) -> DataFrame:
    """The verdict on each (host, template), learned from the pages with a ``label`` (1 is accepted).

    A template that its host has no labels for leans on the same template of all hosts.
    """
    good, labelled = F.sum(F.col("label")), F.count("label")
    leaves = pages.groupBy("host", "template").agg(F.coalesce(good, F.lit(0)).alias("good"), labelled.alias("n"))
    parent = F.regexp_replace("template", r"[^/*]+(?=[/*]*$)", "*")
    leaves = leaves.withColumn("parent", parent)
    siblings = leaves.groupBy("host", "parent").agg(F.sum("good").alias("all_good"), F.sum("n").alias("all_n"))
    rest, rest_good = F.col("all_n") - F.col("n"), F.col("all_good") - F.col("good")
    share = F.try_divide("all_good", "all_n")
    gap = F.abs(F.try_divide("good", "n") - F.try_divide(rest_good, rest))
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), F.col("n")) + F.try_divide(F.lit(1), rest)))
    alike = F.coalesce(gap <= APART * error, F.lit(False))  # unknown without labels on both sides
    branches = (leaves.join(siblings, ["host", "parent"])
                .withColumn("branch", F.when(alike, F.col("parent")).otherwise(F.col("template"))))
    of_host = branches.groupBy("host", "branch").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    of_all = branches.groupBy("branch").agg(F.sum("good").alias("any_good"), F.sum("n").alias("any_n"))
    prior = (F.col("any_good") + 0.5 * PRIOR_PAGES) / (F.col("any_n") + PRIOR_PAGES)
    purity = (F.col("host_good") + prior * PRIOR_PAGES) / (F.col("host_n") + PRIOR_PAGES)
    return (branches.select("host", "template", "branch").join(of_host, ["host", "branch"]).join(of_all, "branch")
            .select("host", "template", F.when(purity >= 0.5, "allow").otherwise("block").alias("learned")))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``template`` and ``verdict`` by ``url``.

    A rule names a host, which includes its subdomains, and the start of a path. A null url, or
    one without ``://``, has an empty host and path and is judged by their template. Repeated
    rows are judged alike; columns of ``pages`` with the added names are replaced.
    """
    rules = RULES if rules is None else rules
    added = {"host", "path", "rule", "template", "verdict"}
    pages, own = set_aside(pages.select(*[pages[c] for c in pages.columns if c.lower() not in added]), "url")
    split = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    placed = with_templates(ruled.withColumn("label", (said == "allow").cast("int")))
    learned = template_verdicts(placed.select("host", "template", "label"))
    return (placed.join(learned, ["host", "template"], "left")
            .withColumn("verdict", F.coalesce(said, "learned"))
            .select(*own, "host", "path", "rule", "template", "verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule, template and verdict for the url of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
