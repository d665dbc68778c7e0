"""Filtering pages by url: fixed rules first, then a tree of path templates per host.

A template is a path whose variable segments are wildcards. Labelled urls tell how many pages are
bad. From the root of a host down, a branch stands apart if its share of bad pages differs from
that of its siblings; all others of a place merge into one wildcard, so small branches lean on each
other's labels. This holds at every depth and for any number of branches. A template is rejected if
its smoothed share is above a limit. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskfall.llm.storage import durable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (verdict, host, path): the host with all its subdomains, and paths that start so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
LEAST_PAGES = 10
PRIOR_PAGES = 10.0
DIFFERENCE = 3.0
MOST_BAD = 0.5
MERGED = "?"  # the wildcard of a place; no path holds a question mark
MOST_BROADCAST_CHARACTERS = 10_000_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column,
                  rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for verdict, of, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The segments of a path, with a star for each number in them."""
    plain = F.regexp_replace(F.regexp_replace(path, r"[0-9]+", "*"), r"^/|/$", "")
    return F.split(plain, "/")


def _segment(level: int) -> Column:
    return F.coalesce(F.get("segments", F.lit(level)), F.lit(""))


def _differs(bad: Column, pages: Column, share: Column) -> Column:
    """Whether so many bad pages are more or fewer than chance gives at a share."""
    return F.abs(bad / pages - share) > DIFFERENCE * F.sqrt(share * (1 - share) / pages)


def _step_down(rows: DataFrame, apart: DataFrame, level: int) -> DataFrame:
    """Move each row's ``place`` one level down: to the branch of its own segment if that stands
    apart, else to the wildcard."""
    own = apart.where(F.col("level") == level).select(
        "host", "place", F.col("segment").alias("own"), F.lit(True).alias("is_apart"))
    found = rows.withColumn("own", _segment(level)).join(own, ["host", "place", "own"], "left")
    below = F.concat("place", F.lit("/"), F.when(F.col("is_apart"), F.col("own")).otherwise(MERGED))
    return found.withColumn("place", below).drop("own", "is_apart")


def template_tree(labelled: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The judged templates of rows of ``host``, ``path`` and ``bad`` (0 or 1), the branches that
    stand apart, and the number of levels.

    Templates have ``host``, ``place``, ``n_pages``, ``n_bad`` and ``bad_share``; branches have
    ``level``, ``host``, ``place`` and ``segment``. A branch needs ``LEAST_PAGES`` labels to stand
    apart, so levels that no host has so many labels for are left out. Rows without a label count
    for nothing.
    """
    counts = durable(labelled.where("bad IS NOT NULL AND host IS NOT NULL")
                     .groupBy("host", _segments(F.coalesce("path", F.lit(""))).alias("segments"))
                     .agg(F.count("*").alias("n_pages"), F.sum("bad").alias("n_bad"))
                     .withColumn("place", F.lit("")))
    sums = [F.sum(name).alias(name) for name in ("n_pages", "n_bad")]
    depths = counts.select("host", "n_pages", F.explode(F.sequence(F.lit(1), F.size("segments")))
                           .alias("depth")).groupBy("host", "depth").agg(sums[0])
    levels = depths.where(F.col("n_pages") >= LEAST_PAGES).agg(F.max("depth")).first()[0] or 0
    apart = None
    for level in range(levels):
        branches = counts.groupBy("host", "place", _segment(level).alias("segment")).agg(*sums)
        places = branches.groupBy("host", "place").agg(F.sum("n_pages").alias("all_pages"),
                                                       F.sum("n_bad").alias("all_bad"))
        others = ((F.col("all_bad") - F.col("n_bad")
                   + PRIOR_PAGES * F.col("all_bad") / F.col("all_pages"))
                  / (F.col("all_pages") - F.col("n_pages") + PRIOR_PAGES))
        found = durable(branches.where(F.col("n_pages") >= LEAST_PAGES)
                        .join(places, ["host", "place"])
                        .where(_differs(F.col("n_bad"), F.col("n_pages"), others))
                        .select(F.lit(level).alias("level"), "host", "place", "segment"))
        apart = found if apart is None else apart.unionByName(found)
        counts = durable(_step_down(counts, found, level))
    if apart is None:
        apart = counts.limit(0).select(F.lit(0).alias("level"), "host", "place",
                                       F.lit("").alias("segment"))
    templates = counts.groupBy("host", "place").agg(*sums)
    overall = F.lit(labelled.agg(F.avg("bad")).first()[0] or 0.0)
    hosts = counts.groupBy("host").agg(
        ((F.sum("n_bad") + PRIOR_PAGES * overall) / (F.sum("n_pages") + PRIOR_PAGES)).alias("prior"))
    share = (F.col("n_bad") + PRIOR_PAGES * F.col("prior")) / (F.col("n_pages") + PRIOR_PAGES)
    return templates.join(hosts, "host").withColumn("bad_share", share).drop("prior"), apart, levels


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if all its text together is short."""
    names = [name for name, kind in table.dtypes if kind == "string"]
    size = table.agg(F.sum(sum((F.length(name) for name in names), F.lit(20)))).first()[0] or 0
    return F.broadcast(table) if size <= MOST_BROADCAST_CHARACTERS else table


def judge(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
          rules: Sequence[tuple[str, str, str]] = RULES, most_bad: float = MOST_BAD) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A page that no rule fits is blocked if its template is rejected; hosts and templates
    without labels are allowed, and so are null urls. Repeated rows give repeated rows. Only the id
    and the url are read, so other columns may have any names.
    """
    templates, apart, levels = template_tree(labelled)
    rejected = _small(durable(templates.where(F.col("bad_share") > most_bad).select(
        "host", "place", F.lit(True).alias("rejected"))))
    apart = _small(apart)
    rows = (pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumns({"segments": _segments(F.col("path")), "place": F.lit("")}))
    for level in range(levels):
        rows = _step_down(rows, apart, level)
    return rows.join(rejected, ["host", "place"], "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("rejected"), "block"), F.lit("allow"))
        .alias("verdict"))
