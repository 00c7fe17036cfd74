"""URL filter: fixed rules, and path templates learned per host from labelled URLs.

The paths of a host form a tree.  Segments that vary become wildcards, branches whose labels
look alike are merged, and a template is rejected when nearly all its labelled URLs are bad.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
# Words that sites for gambling, adult content, pills, advertising and link spam carry in their names.
SPAM_HOST_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "jackpot", "payday", "pills", "poker", "porn",
    "sex", "slots", "spam", "viagra", "xxx",
)


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL and for a text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def spam_host(url: str, words: tuple[str, ...] = SPAM_HOST_WORDS) -> Column:
    """A label for ``judge_urls``: true if the host has one of ``words`` as a whole word.

    Otherwise NULL, as a host without such a word is not known to be good.
    """
    return F.when(split_url(url)[0].rlike(rf"(?<![a-z0-9])({'|'.join(words)})(?![a-z0-9])"), True)


def _rule(value: str, rules: tuple[UrlRule, ...]) -> Column:
    """An attribute of the longest rule that fits."""
    ordered = sorted(rules, key=lambda r: len(r.text), reverse=True)
    return F.coalesce(*[F.when(r.fits(), F.lit(getattr(r, value))) for r in ordered], F.lit(None).cast("string"))


def path_templates(urls: DataFrame, least: int = 20, alike: float = 3.0) -> DataFrame:
    """``host, shape, template, labelled, bad`` from ``urls(host, shape, n, labelled, bad)``.

    ``shape`` is the array of a path's segments.  Level by level below each host, a segment
    stays as it is if it is frequent (``least`` URLs) and its share of bad labels differs
    from that of its siblings by ``alike`` standard errors or more.  Every other segment
    becomes ``*``: the variable ones, and the branches that look like the rest.  The levels end
    where no template has ``least`` URLs that go deeper.
    """
    rows = urls.withColumn("template", F.lit(""))
    for level in count():
        segment = F.get("shape", F.lit(level))
        sums = [F.sum(c).alias(c) for c in ("n", "labelled", "bad")]
        parent = reliable_checkpoint(rows.groupBy("host", "template").agg(
            F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"),
            F.sum(F.when(segment.isNotNull(), F.col("n"))).alias("deeper"),
        ))
        if parent.where(F.col("deeper") >= least).isEmpty():
            rest = F.greatest(F.size("shape") - level, F.lit(0))
            return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest)))
        branch = rows.where(segment.isNotNull()).groupBy("host", "template", segment.alias("segment")).agg(*sums)
        branch = reliable_checkpoint(branch.where(F.col("n") >= least))
        rest = F.col("all_labelled") - F.col("labelled")
        share = (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), rest)))
        gap = F.abs(F.try_divide("bad", "labelled") - F.try_divide(F.col("all_bad") - F.col("bad"), rest))
        # Where one side has no labels, nothing says that the two are alike.
        differs = F.coalesce(gap >= alike * error, (F.col("labelled") > 0) | (rest > 0))
        own = branch.join(parent, ["host", "template"]).where(differs)
        own = reliable_checkpoint(own.select("host", "template", "segment", F.lit(True).alias("own")))
        rows = rows.withColumn("segment", segment).join(own, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template"))
            .otherwise(F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*")))
        ).drop("segment", "own")
        rows = reliable_checkpoint(rows)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = URL_RULES, id_col: str = "page_id",
               url_col: str = "url", bad: Column | None = None, purity: float = 0.9,
               weight: float = 5.0) -> DataFrame:
    """``host, path, rule, verdict, template`` for every row.

    The longest rule that fits decides.  Elsewhere the URL's template decides: it is blocked
    if its share of bad labels, smoothed by ``weight`` URLs at the share over all labels, is
    ``purity`` or more.  ``bad`` is a Boolean label, NULL where there is none; without it the
    rules' own verdicts are the labels, so the templates carry a rule over to URLs of the
    same make that it misses.  Templates without labels are allowed.

    Labels are summed per host and path shape first, so a host with most of the URLs is a few
    rows to the tree.
    """
    host, path = split_url(url_col)
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                          (F.lit(None).cast("boolean") if bad is None else bad).alias("bad"))
    judged = judged.withColumn("rule", _rule("text", rules)).withColumn("verdict", _rule("verdict", rules))
    label = F.col("verdict") == "block" if bad is None else F.col("bad")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    judged = judged.withColumn("shape", shape).withColumn("bad", label)
    shapes = reliable_checkpoint(judged.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    ))
    labelled, total_bad = shapes.agg(F.sum("labelled"), F.sum("bad")).first()
    prior = (total_bad or 0) / labelled if labelled else 0.0
    templates = path_templates(shapes)
    smoothed = (F.sum("bad") + weight * prior) / (F.sum("labelled") + weight)
    blocked = templates.groupBy("host", "template").agg(smoothed.alias("share"), F.sum("labelled").alias("seen"))
    blocked = blocked.select("host", "template", ((F.col("share") >= purity) & (F.col("seen") > 0)).alias("blocked"))
    by_shape = reliable_checkpoint(
        templates.select("host", "shape", "template").join(reliable_checkpoint(blocked), ["host", "template"])
    )
    return judged.drop("bad").join(by_shape, ["host", "shape"], "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "template",
    )
