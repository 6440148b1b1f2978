"""URL filters: host and path rules, and a trained judge for the URLs that no rule covers.

The judge is a gradient-boosted tree ensemble on lexical features: lengths, depth,
shares of digits and other signs, entropy, parameters and statistics of the host's suffix.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwise.llm.tables import let
from orderwise.session import stored

FEATURES = [
    "url_chars", "host_chars", "name_chars", "labels", "depth", "digit_share", "host_digit_share", "sign_share", "host_signs",
    "url_entropy", "host_entropy", "parameters", "suffix_chars", "suffix_blocked",
]


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that fits a host or its subdomains and the beginning of a path, else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _entropy(text: Column) -> Column:
    """Bits per character."""

    def of(own: Column) -> Column:
        share = lambda c: F.size(F.filter(own, lambda x: x == c)) / F.size(own)
        return F.aggregate(F.array_distinct(own), F.lit(0.0), lambda sum_, c: sum_ - let(share(c), lambda p: p * F.log2(p)))

    return F.when(F.length(text) > 0, let(F.split(text, ""), of)).otherwise(0.0)


def features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``) plus ``suffix`` and the lexical features but for the suffix's statistics."""
    url, host = F.coalesce("url", F.lit("")), host_of(F.col("url"))
    share = lambda text, pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    labels = F.split(host, r"\.")
    return urls.select(
        "*",
        F.element_at(labels, -1).alias("suffix"),
        F.length(url).alias("url_chars"),
        F.length(host).alias("host_chars"),
        F.array_max(F.transform(labels, F.length)).alias("name_chars"),
        F.size(labels).alias("labels"),
        F.regexp_count(path_of(F.col("url")), F.lit("/[^/]")).alias("depth"),
        share(url, "[0-9]").alias("digit_share"),
        share(host, "[0-9]").alias("host_digit_share"),
        share(url, "[^0-9A-Za-z]").alias("sign_share"),
        F.regexp_count(host, F.lit("[^0-9a-z.]")).alias("host_signs"),
        _entropy(url).alias("url_entropy"),
        _entropy(host).alias("host_entropy"),
        F.regexp_count(url, F.lit("[?&][^?&#=]+=")).alias("parameters"),
        F.length(F.element_at(labels, -1)).alias("suffix_chars"),
    )


@dataclass
class Judge:
    """A trained ensemble, with the share of blocked URLs per host suffix that it learned from."""

    model: GBTClassificationModel | None
    suffixes: dict[str, float]
    usual: float

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` plus ``blocked``, true where blocking is the more likely; nothing is without a model."""
        if self.model is None:
            return urls.withColumn("blocked", F.lit(False))
        made = self.model.transform(_vectors(features(urls), self.suffixes, self.usual))
        return made.select(*urls.columns, (vector_to_array("probability")[1] > 0.5).alias("blocked"))


def _vectors(featured: DataFrame, suffixes: dict[str, float], usual: float) -> DataFrame:
    known = F.create_map(*[F.lit(x) for pair in suffixes.items() for x in pair]) if suffixes else F.create_map(F.lit(""), F.lit(usual))
    share = F.coalesce(F.try_element_at(known, F.col("suffix")), F.lit(usual))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured.withColumn("suffix_blocked", share))


def train(labelled: DataFrame, most_rows: int = 20_000, most_suffixes: int = 200, rounds: int = 20, depth: int = 4) -> Judge:
    """A judge from ``url, blocked`` rows.

    The ensemble is fitted on at most ``most_rows`` of them, chosen by the hash of the
    URL, and knows the ``most_suffixes`` most frequent suffixes of those; that bounds
    the fit however many labels there are. Null URLs and labels are ignored. With labels
    of one kind only there is nothing to learn, and the judge blocks nothing.
    """
    rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    sample = stored(features(rows.orderBy(F.xxhash64("url"), "url", "label").limit(most_rows)), "labelled-urls")
    count, bad = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if bad in (0, count):
        return Judge(None, {}, 0.0)
    usual = bad / count
    # A suffix seen rarely stays near the usual share.
    share = ((F.sum("label") + 10 * usual) / (F.count("*") + 10)).alias("share")
    frequent = sample.groupBy("suffix").agg(share, F.count("*").alias("n")).orderBy(F.desc("n"), "suffix").limit(most_suffixes)
    suffixes = {row.suffix: row.share for row in frequent.collect()}
    classifier = GBTClassifier(labelCol="label", featuresCol="features", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7)
    return Judge(classifier.fit(_vectors(sample, suffixes, usual).select("features", "label")), suffixes, usual)


def verdicts(pages: DataFrame, allow: list[str], block: list[str], judge: Judge, id_column: str = "page_id") -> DataFrame:
    """``id, host, path, rule, verdict`` per page: the rule's verdict, else the judge's.

    A null URL or one without ``://`` has an empty host and path, fits no rule and goes to the judge.
    """
    url = F.col("url")
    placed = judge.blocked(pages.select(id_column, "url")).withColumns({"host": host_of(url), "path": path_of(url)})
    placed = placed.withColumn("rule", rule_for(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    return placed.select(id_column, "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
