"""Allow or block web addresses by rules and a learned filter.

A rule names a host and the beginning of a path; it fits that host and all
its subdomains, and the longest fitting rule decides.  Addresses without a
rule are judged by a logistic regression on hashed character n-grams of
host and path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.storage import new_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Examples of addresses made up for training: 1 for spam, 0 for ordinary pages.
LABELLED_URLS = [
    ("http://casino-win.example/en/12", 1), ("https://www.best-casino.example/play", 1), ("http://casino-online.example/slots", 1),
    ("https://free-bets.example/en/7", 1), ("http://sports-bets.example/odds", 1), ("https://m.bets-win.example/de/3", 1),
    ("http://cheap-pills.example/es/4", 1), ("https://buy-pills.example/order", 1), ("http://pills-online.example/fr/9", 1),
    ("https://free-money.example/win", 1), ("http://win-cash.example/now", 1), ("https://cheap-loans.example/apply", 1),
    ("http://hot-dates.example/en/55", 1), ("https://free-gifts.example/claim", 1), ("http://replica-watches.example/buy", 1),
    ("https://www.cheap-meds.example/en/8", 1), ("http://blog.poker-win.example/en/2", 1), ("https://m.free-spins.example/fr/5", 1),
    ("http://ads-server.example/en/3", 1), ("https://click-track.example/de/6", 1), ("http://ad-tracker.example/en/1", 1),
    ("https://adult-videos.example/en/9", 1), ("http://www.adult-chat.example/fr/2", 1), ("http://link-farm.example/es/7", 1),
    ("https://spam-links.example/en/4", 1), ("http://m.spam-mail.example/en/11", 1), ("https://www.track-ads.example/en/5", 1),
    ("https://www.library.example/en/12", 0), ("http://news.example/world/2023", 0), ("https://blog.gardening.example/en/7", 0),
    ("http://museum.example/de/3", 0), ("https://m.weather.example/es/4", 0), ("http://university.example/fr/9", 0),
    ("https://recipes.example/en/55.html", 0), ("http://www.history.example/articles", 0), ("https://city.example/council", 0),
    ("http://thestation.example/en/8", 0), ("https://www.reading.example/de/2", 0), ("http://blog.theother.example/en/5", 0),
    ("https://m.nation.example/en/77/", 0), ("http://science.example/papers", 0), ("https://music.example/fr/31.html", 0),
    ("http://www.travel-notes.example/en/6", 0), ("https://open-data.example/es/18", 0), ("http://bird-watching.example/en/44", 0),
    ("https://m.mathematics.example/en/21", 0), ("http://m.thethird.example/de/61", 0), ("https://www.health.example/fr/15", 0),
    ("http://blog.thoughts.example/de/70", 0), ("https://theatre.example/en/90/", 0), ("http://m.northern.example/es/13", 0),
    ("https://blog.cooking.example/fr/28", 0), ("http://www.station.example/en/35?page=2", 0), ("https://letters.example/de/41", 0),
]


def _parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null or an address without ``://``."""
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, PARTS, 1), UPPER, UPPER.lower()), F.regexp_extract(known, PARTS, 2)


def _fits(rule: str, host: Column, path: Column) -> Column:
    rule_host, slash, rest = rule.partition("/")
    return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``_host`` and ``_path``, each closed by marks and with digits made alike."""
    host, path = (F.regexp_replace(part, "[0-9]", "0") for part in _parts(F.col("url")))
    return urls.withColumn("_host", F.concat(F.lit("^"), host, F.lit("$"))).withColumn("_path", F.concat(F.lit("^"), path, F.lit("$")))


def train(labelled: DataFrame, size: int = 4, features: int = 1 << 13) -> PipelineModel:
    """Fit the filter on ``labelled`` (url, label), a table small enough to label by hand and so for one task."""
    steps = []
    for part in ("_host", "_path"):
        steps += [
            RegexTokenizer(inputCol=part, outputCol=f"{part}_letters", pattern="(?s).", gaps=False),
            NGram(n=size, inputCol=f"{part}_letters", outputCol=f"{part}_ngrams"),
            HashingTF(numFeatures=features, binary=True, inputCol=f"{part}_ngrams", outputCol=f"{part}_hashed"),
        ]
    steps.append(VectorAssembler(inputCols=["_host_hashed", "_path_hashed"], outputCol="_features"))
    steps.append(LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=30, predictionCol="_spam"))
    # The fitted model holds on to its session; the one read back is free to go to the tasks.
    path = new_path(labelled.sparkSession, "url-filter")
    Pipeline(stages=steps).fit(with_features(labelled).coalesce(1)).write().save(path)
    return PipelineModel.load(path)


def judge(pages: DataFrame, model: PipelineModel, allow: list[str], block: list[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url).

    Rules are written ``host/path``.  ``rule`` is the one that decided, or
    null where the learned filter did.  Null addresses, and those without
    ``://``, have an empty host and path, and the filter judges them too.
    """
    scored = model.transform(with_features(pages.select("page_id", "url")))
    host, path = _parts(F.col("url"))
    rule = F.coalesce(*[F.when(_fits(r, host, path), F.lit(r)) for r in sorted([*allow, *block], key=len, reverse=True)], F.lit(None))
    learned = F.when(F.col("_spam") == 1, "block").otherwise("allow")
    verdict = F.when(rule.isNull(), learned).when(rule.isin(allow), "allow").otherwise("block")
    return scored.select("page_id", host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict"))
