"""Judging urls: hand-written rules first, gradient-boosted trees for the rest.

A rule names a host and the beginning of a path.  It fits its host and all
subdomains, and the longest rule that fits a url decides.  The urls that rules
decide are the labelled examples from which boosted trees learn to judge the
others by how a url is written: its length and depth, digits, entropy,
parameters, and how often each host suffix is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.session import materialize

SAMPLE_ROWS = 20_000     # most labelled urls the trees are trained on
TREES = 12
DEPTH = 4
_SMOOTH = 10.0           # labelled urls that an even chance weighs as in a suffix's share


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for urls under ``host`` whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns host and path, else null."""
    decided = [F.when(((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host)))
                      & F.startswith("path", F.lit(r.path)), F.lit(value(r)))
               for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*decided, F.lit(None).cast("string"))


def _suffix(labels: int) -> Column:
    """The last ``labels`` parts of the host."""
    return F.substring_index("host", ".", -labels)


def lexical(urls: DataFrame) -> tuple[DataFrame, list[str]]:
    """Adds the features that only need the url itself; returns their names too."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    features = {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_parts": count("host", r"[^.]+"),
        "depth": count("path", r"[^/]+"),
        "path_length": F.length("path").cast("double"),
        "digit_ratio": count(url, "[0-9]") / length,
        "symbol_ratio": count(url, r"[^0-9A-Za-z/:.]") / length,
        "parameters": count(query, "[^&]+"),
        "first_part_length": F.length(F.regexp_extract("path", "^/([^/]*)", 1)).cast("double"),
        "entropy": -F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                                lambda total, c: total + F.when(c == "", 0.0).otherwise(
                                    share(c) * F.log2(share(c)))),
    }
    return urls.withColumns(features), list(features)


def _blocked_shares(labelled: DataFrame, suffixes: dict[str, int]) -> dict[str, DataFrame]:
    """For each kind of host suffix, how often all labelled urls under it are blocked."""
    hosts = _suffix(max(suffixes.values())).alias("host")
    hosts = materialize(labelled.groupBy(hosts).agg(F.sum("label").alias("blocked"), F.count("*").alias("urls")))
    blocked, total = hosts.agg(F.sum("blocked"), F.sum("urls")).first()
    # Both verdicts weigh alike, however many urls each has.
    against = F.sum("blocked") * (total / 2 / blocked)
    weight = against + F.sum(F.col("urls") - F.col("blocked")) * (total / 2 / (total - blocked))
    share = (against + _SMOOTH / 2) / (weight + _SMOOTH)
    return {name: hosts.groupBy(_suffix(n).alias(name)).agg(share.alias(name + "_blocked"))
            for name, n in suffixes.items()}


def judge(pages: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per page: page_id, host, path, rule (the one that decided, or null), verdict, blocked.

    ``pages`` needs page_id and url; other columns are ignored.  The trees are
    trained on at most ``rows`` urls that rules decide, drawn by a hash of the
    url, but how often a host suffix is blocked is counted over all of them;
    ``blocked`` is their estimate that a url belongs to the blocked ones
    (1 or 0 where a rule decides).  If the rules decide no url or all alike,
    the rest gets that one verdict, or allow.  Null urls have empty parts and
    are judged like others; repeated rows stay repeated.
    """
    parts = pages.select("page_id", "url", host("url").alias("host"), path("url").alias("path"))
    parts = parts.withColumn("rule", _fitting(rules, lambda r: r.name))
    label = _fitting(rules, lambda r: r.verdict) == "block"
    parts = parts.withColumn("label", label.cast("double"))

    drawn = (parts.where("label is not null").orderBy(F.xxhash64(F.lit(5), "url"), "url").limit(rows)
             .select("url", "host", "path", "label").persist())
    total, blocked = drawn.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocked in (0, total):
        estimate = parts.withColumn("estimate", F.lit(1.0 if blocked else 0.0))
    else:
        # Both verdicts weigh alike, however many urls each has.
        drawn = drawn.withColumn("weight", F.when(F.col("label") == 1, total / 2 / blocked)
                                 .otherwise(total / 2 / (total - blocked)))
        suffixes = {"suffix": 1, "site": 2}
        rated = _blocked_shares(parts.where("label is not null"), suffixes)

        def features(urls: DataFrame) -> tuple[DataFrame, list[str]]:
            urls, names = lexical(urls)
            for name, n in suffixes.items():
                urls = (urls.withColumn(name, _suffix(n)).join(rated[name], name, "left")
                        .fillna(0.5, [name + "_blocked"]))
            return urls, names + [name + "_blocked" for name in suffixes]

        examples, names = features(drawn)
        trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH,
                              seed=1)
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(examples)
        estimate = model.transform(features(parts)[0]).withColumn(
            "estimate", vector_to_array("probability")[1])
    drawn.unpersist()
    blocked = F.coalesce("label", "estimate")
    return estimate.select("page_id", "host", "path", "rule",
                           F.when(blocked >= 0.5, "block").otherwise("allow").alias("verdict"),
                           blocked.alias("blocked"))
