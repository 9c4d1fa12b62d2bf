"""URL filtering: written rules first, and a character language-model ratio where no rule fits.

Two smoothed variable-order Markov models, of accepted and of rejected URLs, read every character
after the longest context that they have seen.  The difference of their log-likelihoods, per
character, tells which kind a URL resembles; the threshold is set on URLs kept out of the fit, so
that a given share of accepted ones passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watermill.llm.texts import hashed_below, map_batches, texts
from watermill.settings import materialize

# Upper-case ASCII letters and their lower-case forms.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 4
START = "\x02"
# Distinct URLs that the models are fitted on at most, of each kind; their threshold takes a fifth of them.
FIT_URLS = 20_000
# Share of accepted URLs that must pass.
PASSING = 0.99


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains and the paths that start as the rule's: ``example.com/en/``."""

    text: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.text.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


# What the corpus takes and refuses by decision.
RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)


def with_rule(df: DataFrame, rules: tuple[UrlRule, ...] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``rule_verdict`` (both null where none fits).

    A null URL, or one without ``://``, has an empty host and path and so fits no rule.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    split = df.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.lit("")),
        "path": F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))})
    found = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        found = F.when(rule.fits(), rule.text).otherwise(found)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return split.withColumns({"rule": found, "rule_verdict": verdict})


class MarkovModel:
    """Characters after contexts of up to ``ORDER`` others, longer contexts backed by shorter ones.

    Witten-Bell smoothing: the more different characters follow a context, the more the next
    shorter one counts; below all lies an even chance for every character.
    """

    def __init__(self, counts: dict[str, int]) -> None:
        self._count = counts
        self._seen: dict[str, int] = defaultdict(int)
        self._kinds: dict[str, int] = defaultdict(int)
        for gram, count in counts.items():
            self._seen[gram[:-1]] += count
            self._kinds[gram[:-1]] += 1

    def log_likelihood(self, text: str) -> float:
        text, total = START * ORDER + text, 0.0
        for end in range(ORDER, len(text)):
            chance = 1 / 0x110000
            for length in range(ORDER + 1):
                context = text[end - length : end]
                seen = self._seen.get(context)
                if not seen:
                    break
                kinds = self._kinds[context]
                chance = (self._count.get(context + text[end], 0) + kinds * chance) / (seen + kinds)
            total += math.log(chance)
        return total


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = -math.inf

    def ratio(self, url: str) -> float:
        """Log-likelihood difference per character: above 0 the URL resembles accepted ones more."""
        return (self.accepted.log_likelihood(url) - self.rejected.log_likelihood(url)) / max(1, len(url))


def fit_urls(df: DataFrame, accepted: Column, url: str = "url", fit_urls: int = FIT_URLS, passing: float = PASSING) -> UrlModel:
    """Fit both models on the URLs of ``df``, of which ``accepted`` says true or false; null ones are left out.

    At most ``fit_urls`` distinct URLs of each kind take part, picked by their hash; the n-grams
    of this bounded sample are counted by Spark.  Without URLs of both kinds everything passes.
    """
    known = df.select(F.col(url).alias("url"), accepted.alias("accepted")).dropna()
    sizes = {row[0]: row[1] for row in known.groupBy("accepted").agg(F.approx_count_distinct("url", 0.02)).collect()}
    picked = [known.where((F.col("accepted") == kind) & hashed_below(fit_urls, sizes.get(kind, 0), "url")).distinct()
              .orderBy(F.xxhash64("url"), "url").limit(fit_urls) for kind in (True, False)]
    sample = materialize(picked[0].union(picked[1])).withColumn("held_out", F.pmod(F.xxhash64(F.lit("threshold"), "url"), F.lit(5)) == 0)
    padded = F.concat(F.lit(START * ORDER), "url")
    grams = F.flatten(F.transform(
        F.sequence(F.lit(ORDER + 1), F.char_length(padded)),
        lambda end: F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda size: F.substring(padded, end - size + 1, size))))
    counted = (sample.where("not held_out and url != ''").select("accepted", F.explode(grams).alias("gram"))
               .groupBy("accepted", "gram").agg(F.count("*").alias("n")).collect())  # bounded by fit_urls
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for kind, gram, n in counted:
        counts[kind][gram] = n
    model = UrlModel(MarkovModel(counts[True]), MarkovModel(counts[False]))
    if not counts[True] or not counts[False]:
        return model
    ratios = sorted(model.ratio(row.url) for row in sample.where("held_out and accepted").select("url").collect())
    return UrlModel(model.accepted, model.rejected, ratios[int((1 - passing) * len(ratios))] if ratios else 0.0)


def judge_urls(df: DataFrame, model: UrlModel, url: str = "url") -> DataFrame:
    """Add ``ratio`` and ``verdict``, ``allow`` or ``block``: the rule's if one fits, else the model's.

    Expects the columns of ``with_rule``.  A null or empty URL has the ratio 0.  Columns named
    ``ratio`` or ``verdict`` are replaced.
    """
    spark = df.sparkSession
    df = df.drop("ratio", "verdict")
    shared = spark.sparkContext.broadcast(model)  # bounded by the URLs of the fit

    def make():
        known = shared.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.append_column("ratio", pa.array(map(known.ratio, texts(batch, url)), pa.float64()))

        return step

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    own = F.when(F.col("ratio") >= F.lit(model.threshold), "allow").otherwise("block")
    return map_batches(df, make, f"{columns}, ratio double").withColumn("verdict", F.coalesce("rule_verdict", own))
