"""Verdicts on page addresses: explicit rules for hosts and paths, and a small learned model for all others.

The model is a logistic regression on hashed character n-grams of host and path, fitted on a labelled table of addresses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.texts import unused_name


class Rule(NamedTuple):
    """A verdict for a host, all its subdomains, and the paths that begin with `path`."""

    host: str
    path: str
    verdict: str


#: Invented addresses of the kinds of pages to leave out of a corpus, and of ordinary ones.
BLOCKED_EXAMPLES = """
http://casino-royal.example.com/slots/12
https://www.online-casino.example.org/en/88.html
http://win-casino.example.net/bonus
https://casino-spins.example.com/fr/410
http://m.best-casino.example.org/de/5120?ref=x
https://bets-today.example.com/en/77
http://free-bets-now.example.net/es/9013.html
https://www.sports-bets.example.org/en/3301/
http://betting-free.example.com/odds
https://m.live-bets.example.net/fr/6120#top
http://free-poker.example.com/en/2210
https://poker-win.example.org/table/4
https://www.jackpot-win.example.net/de/1108
http://free-spins.example.org/en/5170
https://cheap-pills-online.example.com/en/6021
http://www.pills-shop.example.net/de/401.html
https://buy-pills.example.org/order
http://m.diet-pills.example.com/fr/7711
https://cheap-meds.example.net/en/9100/
http://cheap-viagra.example.org/es/12
https://cheap-replica.example.com/watches/3
http://replica-bags.example.net/en/4402
https://www.xxx-videos.example.com/en/18
http://free-porn.example.org/watch/9
https://adult-cams.example.net/live
http://hot-singles.example.com/chat/77
https://quick-loans.example.org/apply
http://payday-loans.example.net/en/300
https://free-crack.example.com/keygen/8.html
http://download-warez.example.org/en/61
https://ads-server.example.com/click/5
http://track-ads.example.net/pixel/88.html
https://m.clicks-tracker.example.org/en/1400
http://ads.example.net/banner/7
https://link-farm.example.com/en/3020
http://seo-spam.example.org/fr/81/
http://www.spam-links.example.net/de/4410
"""
ORDINARY_EXAMPLES = """
http://library.example.com/en/88
https://www.gardening.example.org/en/410.html
http://weather.example.net/de/5120
https://blog.kitchen.example.com/fr/77?page=2&ref=x
http://m.harbour.example.org/en/9013
https://history.example.net/es/3301/
http://www.science.example.com/articles/6120#top
https://teachers.example.org/en/2210
http://blog.winter.example.net/de/1108.html
https://m.thinking.example.com/en/5170
http://mountain.example.org/fr/6021
https://www.theatre.example.net/en/401/
http://nation.example.com/en/7711?utm_source=feed
https://m.brother.example.org/es/9100
http://blog.another.example.net/en/12
https://station.example.com/de/4402
http://www.hiking-club.example.org/en/18
https://city-council.example.net/minutes/9
http://open-source.example.com/docs/install.html
https://www.bird-watching.example.org/en/300
http://reading.example.net/fr/8
https://m.handbook.example.com/en/61
http://orchestra.example.org/en/1204
https://blog.lanterns.example.net/en/7733.html
http://www.shoreline.example.com/es/2048
https://stones.example.org/en/961/
http://m.tradition.example.net/de/555#top
https://research.example.com/papers/2024/17
http://blog.village.example.org/fr/4096
https://www.entrance.example.net/en/31?page=2&ref=x
"""


def examples(spark: SparkSession) -> DataFrame:
    """The bundled labelled table: url, and label 1 for addresses to block."""
    rows = [(url, label) for label, text in ((1, BLOCKED_EXAMPLES), (0, ORDINARY_EXAMPLES)) for url in text.split()]
    return spark.createDataFrame(rows, "url string, label int")


def host_of(url: Column) -> Column:
    """What stands after the first :// up to the next /, ? or #, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands after the host up to the next ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams_of(part: Column, mark: str, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(part) - F.lit(size - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(size))))


def _grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path. A mark before each one keeps those of the host apart."""
    ends = F.concat(F.lit("."), host, F.lit("."))
    return F.concat(*[_grams_of(part, mark, size) for part, mark in ((ends, "h"), (path, "p")) for size in sizes])


def fit(labelled: DataFrame, buckets: int = 1 << 16, penalty: float = 0.01) -> PipelineModel:
    """Fit the model on a table of url and label (1: block). NULL addresses and labels are left out."""
    known = labelled.where("url is not null and label is not null")
    rows = known.select(_grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"), F.col("label").cast("double").alias("label"))
    counts = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    return Pipeline(stages=[counts, LogisticRegression(regParam=penalty, standardization=False)]).fit(rows.coalesce(1))


def _matching(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; NULL if none does. Equal length: block wins."""
    found = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,verdict:string,rule:string>")


def judge(
    pages: DataFrame, rules: list[Rule], model: PipelineModel, url: str = "url", into: str = "address", certainty: float = 2 / 3
) -> DataFrame:
    """Add a struct column (host, path, rule, verdict, probability).

    The longest fitting rule gives the verdict, `allow` or `block`. Where none fits, the model blocks from a
    probability of `certainty`: twice as likely as not, since a page once left out is gone. NULL addresses and those without :// have an empty host and path; the model judges them
    too. Every row stays, and other columns pass through unchanged.
    """
    names = [unused_name(pages, n) for n in ("host", "path")]
    host, path = (F.col(n) for n in names)
    parted = pages.withColumn(names[0], host_of(F.col(url))).withColumn(names[1], path_of(F.col(url)))
    original = [F.col(c) for c in pages.columns]
    packed = parted.select(F.struct(*original).alias("page"), host.alias("host"), path.alias("path"), _grams(host, path).alias("grams"))
    scored = model.transform(packed).withColumn("rule", _matching(F.col("host"), F.col("path"), rules))
    probability = vector_to_array("probability")[1]
    verdict = F.coalesce("rule.verdict", F.when(probability >= certainty, "block").otherwise("allow"))
    address = F.struct("host", "path", "rule.rule", verdict.alias("verdict"), probability.alias("probability"))
    return scored.select("page.*", address.alias(into))
