"""URL filter: allow and block rules, and a character model for the URLs that no rule fits.

Two Markov models, one of accepted and one of rejected URLs, give each character's probability
after those before it: up to ``ORDER``, as many as training URLs have shown together with it. Both
are smoothed towards the model of all URLs. A URL's score is the difference of its log-likelihoods
per character. The score that lies as many standard deviations from the mean of either training
class is the threshold.

URLs that rules accept or reject train the models. Counts cover all of them and are kept for each
string by itself, so the model grows with the URLs. It is joined once with the distinct ends of
what precedes a character, not with every character. Everything runs on built-in functions.

Odd rows: a null URL, or one without ``://``, has an empty host and path, fits no rule and scores 0.
Repeated rows are judged alike. Without URLs of both kinds all scores are 0 and the verdict is allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored

RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
ORDER, PRIOR = 4, 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def with_rule(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Adds ``rule``, the longest that fits host and path, and its ``decision``."""
    found = F.lit(None).cast("struct<rule:string,decision:string>")
    for rule, decision in sorted(rules, key=lambda x: len(x[0])):
        host, path = rule.split("/", 1)
        fits = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits &= F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(decision).alias("decision"))).otherwise(found)
    return pages.withColumn("_found", found).select("*", "_found.rule", "_found.decision").drop("_found")


def _places(urls: DataFrame) -> DataFrame:
    """A row for each character of ``text``, with ``tail``, it and up to ORDER characters before it,
    and a row without a tail for an empty text."""
    text, i = F.col("text"), F.col("_at")
    places = urls.withColumn("_at", F.explode_outer(F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))))
    return places.withColumn("tail", F.substring(text, F.greatest(i - ORDER, F.lit(1)), F.least(i, F.lit(ORDER + 1)))).drop("_at")


def _ends() -> Column:
    """The strings of 1 and more characters that end where ``tail`` does."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.length("tail")), lambda k: F.substring(F.col("tail"), -k, k))).alias("string")


def train(urls: DataFrame) -> DataFrame:
    """Per ``string``: the log of how much likelier its last character is, after the others, in an accepted URL.

    ``urls`` has ``text`` and ``decision``."""
    good = F.count_if(F.col("decision") == "allow")
    tails = _places(urls).where("tail is not null").groupBy("tail").agg(good.alias("good"), (F.count("*") - good).alias("bad"))
    counts = tails.select(_ends(), "good", "bad").groupBy("string").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counts = counts.withColumn("context", F.substring(F.col("string"), F.lit(1), F.length("string") - 1))
    contexts = counts.groupBy("context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    share = (F.col("good") + F.col("bad")) / (F.col("all_good") + F.col("all_bad"))
    ratio = F.log((F.col("good") + PRIOR * share) / (F.col("all_good") + PRIOR)) - F.log(
        (F.col("bad") + PRIOR * share) / (F.col("all_bad") + PRIOR)
    )
    return counts.join(contexts, "context").select("string", ratio.alias("ratio"))


def scored(pages: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``score``, the models' log-likelihood difference per character of ``text``."""
    columns = pages.columns
    tails = _places(pages.select("text")).where("tail is not null").select("tail").distinct()
    longest = tails.select("tail", _ends()).join(model, "string").groupBy("tail").agg(F.max_by("ratio", F.length("string")).alias("ratio"))
    places = _places(pages.withColumn("_row", F.monotonically_increasing_id()))
    #: Stored, so that its true size decides how it is joined.
    places = places.join(stored(longest, "url-tails"), "tail", "left")
    return places.groupBy("_row", *columns).agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score")).drop("_row")


def judge(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict."""
    ruled = with_rule(split_url(pages), rules).withColumn("text", F.concat("host", "path"))
    taught = ruled.where("decision is not null").select("text", "decision")
    all_scored = stored(scored(ruled, stored(train(taught), "url-model")), "url-scores")
    classes = all_scored.agg(
        *(f(F.when(F.col("decision") == side, F.col("score"))).alias(f"{name}_{side}")
          for side in ("allow", "block") for name, f in (("mean", F.mean), ("spread", F.stddev_pop)))
    )
    spread = F.col("spread_allow") + F.col("spread_block")
    middle = (F.col("mean_allow") * F.col("spread_block") + F.col("mean_block") * F.col("spread_allow")) / F.nullif(spread, F.lit(0.0))
    threshold = classes.select(F.coalesce(middle, F.lit(0.0)).alias("threshold")).scalar()
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return all_scored.withColumn("verdict", F.coalesce("decision", by_model)).drop("decision", "text")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read(spark, base, "pages", "page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
