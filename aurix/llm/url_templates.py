"""URL filtering by rules, and by path templates where no rule fits, with DataFrame
operations only.

Each host's paths form a tree by segment.  Segments that vary from page to page (numbers,
or many different values that hardly repeat) become a wildcard, so that a branch is a
template such as ``/en/*``.  The pages that rules judge are its labelled examples.  A branch
whose share of blocked examples doesn't differ from the one above by more than chance is
merged with it; branches that differ from it to the same side are merged with each other,
unless they differ among themselves.  Each share is smoothed towards that of the branch
above.  Templates whose share is high are rejected.  The tree grows as long as a branch
holds both blocked and allowed examples, however deep its paths are.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurix.llm.scratch import stored

#: A segment varies if it has this many values or more, each on fewer pages than this on average.
VARIED_VALUES, VARIED_PAGES = 20, 3
#: Examples' worth of weight that the branch above has, deviations that set a branch apart, and the share of blocked pages from which a template is rejected.
PRIOR, DEVIATIONS, REJECTED = 10.0, 2.0, 0.8

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path.  The host lies after the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path then goes up to ``?``, ``#`` or the end.  Both are
    empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, as host and path in one, and its verdict; null if none
    fits.  ``rules`` holds (verdict, host, path).  A rule fits its host and all subdomains
    if the path starts with the rule's."""
    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    return tuple(F.coalesce(*(F.when(fit, value) for fit, value in zip(fits, values)), F.lit(None).cast("string")) for values in ([h + p for _, h, p in ordered], [v for v, _, _ in ordered]))


def _counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Labelled and blocked pages of ``rows`` by ``keys``."""
    return rows.groupBy(*keys).agg(F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked"))


def _smoothed(labelled: str, blocked: str, share: Column) -> Column:
    """The share of blocked pages, drawn towards ``share``."""
    return (F.col(blocked) + PRIOR * share) / (F.col(labelled) + PRIOR)


def _side(labelled: str, blocked: str, share: Column) -> Column:
    """1 or -1 if more or fewer pages are blocked than ``share`` and chance explain, else 0."""
    off = F.try_divide(blocked, labelled) - share
    return F.when(F.abs(off) > DEVIATIONS * F.sqrt(share * (1 - share) / F.nullif(F.col(labelled), F.lit(0))), F.signum(off)).otherwise(0.0)


def _lengthened(pages: DataFrame, level: int) -> DataFrame:
    """``pages`` with the segment at ``level``, or a wildcard for it, added to ``template``;
    ``above`` is the template before."""
    segment = F.get("segments", F.lit(level))
    pages = pages.withColumn("segment", F.when(segment.rlike(r"^\d+(\.\w+)?$"), "*").otherwise(segment)).withColumnRenamed("template", "above")
    values = pages.where("segment != '*'").groupBy("host", "above", "segment").agg(F.count("*").alias("n"))
    varied = values.groupBy("host", "above").agg(F.count("*").alias("kinds"), F.sum("n").alias("n"))
    varied = varied.where((F.col("kinds") >= VARIED_VALUES) & (F.col("n") < VARIED_PAGES * F.col("kinds"))).select("host", "above", F.lit("*").alias("any"))
    pages = pages.join(varied, ["host", "above"], "left")
    return pages.withColumn("template", F.concat("above", F.lit("/"), F.coalesce("any", "segment"))).drop("any", "segment")


def _branches(pages: DataFrame) -> DataFrame:
    """``(host, template, labelled, blocked, share)`` of each branch of ``pages``, which have the
    share of the branch above."""
    above = F.col("share")
    own = _counts(pages, "host", "above", "share", "template").withColumn("side", _side("labelled", "blocked", above))
    alike = own.groupBy("host", "above", "side").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    own = own.join(alike, ["host", "above", "side"])
    apart = _side("labelled", "blocked", F.col("all_blocked") / F.col("all_labelled")) != 0
    share = F.when(F.col("side") == 0, above).when(apart, _smoothed("labelled", "blocked", above)).otherwise(_smoothed("all_labelled", "all_blocked", above))
    return own.select("host", "template", "labelled", "blocked", share.alias("share"))


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``host``, ``path`` and ``verdict``, null if no rule fits) with the
    ``template`` of each path and its ``share`` of blocked pages.

    A host starts from a share of 0, so one without examples, or with few, is not rejected.
    Pages leave the tree once their branch has no examples of both kinds or their path ends."""
    hosts = _counts(pages, "host").withColumn("share", _smoothed("labelled", "blocked", F.lit(0.0)))
    rows = pages.withColumns({"segments": F.array_remove(F.split("path", "/"), ""), "template": F.lit("")}).join(hosts, "host")
    ended, level = [], 0
    while True:
        rows = stored(rows, "url-templates")
        grows = (F.col("blocked") > 0) & (F.col("blocked") < F.col("labelled")) & (F.size("segments") > level)
        ended.append(rows.where(~grows))
        rows = rows.where(grows)
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, ended).drop("segments", "labelled", "blocked")
        rows = _lengthened(rows.drop("labelled", "blocked"), level)
        rows = rows.drop("share", "above").join(_branches(rows), ["host", "template"])
        level += 1


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict, template, share)`` for every row.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or else of the
    page's template.  A null URL has an empty host and path and is allowed.  Each of several
    rows with one id is judged by its own URL.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = with_templates(rows.withColumns({"rule": rule, "verdict": verdict}))
    other = F.when((F.col("host") != "") & (F.col("share") >= REJECTED), "block").otherwise("allow")
    return judged.select("id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"), "template", "share")
