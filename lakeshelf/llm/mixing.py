"""Sample documents so that sources, languages and topics come near their target weights.

Token weights are raked: iterative proportional fitting scales the weights of all sources, then of
all languages and topics, to their targets in turn until every total is right.  A source's factor
follows from its own totals, so sources may be many and stay distributed; only the totals by language
and topic, whose values are few by the targets given, reach the driver.  Weights then become
probabilities that keep as many tokens as the targets allow, and each document is drawn by a hash, so
the sample is the same in every run.

A language or topic can be so scarce that its target could only be met by throwing most of the corpus
away.  If less than LEAST_KEPT of all tokens would be left, it is kept whole instead and stays out of the
fit, and all others share what remains in the proportion of their targets.  What other cells lack, where
their weight asks for more than they have, is at most MOST_LACKING of the sample, unless that too would
leave less than LEAST_KEPT.  So a few documents never cost other groups theirs, and the sample grows with the
corpus.  ``reached_shares`` compares a sample with its targets.

Sources are tempered: a source with n tokens gets a target in proportion to n to the power given.
Languages or topics without a target keep their share of the corpus.  Defined results: null values
form groups like others; documents without words have probability 1, as they weigh nothing; rows
without doc_id are drawn by their text; repeated rows share their fate; an empty table gives none;
other columns are passed through, but for one named ``_mix``, which is replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.quality_rules import BLANKS
from lakeshelf.llm.tables import stored

LANGUAGE_SHARES = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
TOPIC_SHARES = {"prose": 0.85, "tables": 0.05, "legal": 0.05, "contacts": 0.05}
SOURCE_POWER = 0.7
MOST_LACKING = 0.01
LEAST_KEPT = 0.1  # of all tokens
OTHER = "\0other"
MOST_ROUNDS, CLOSE = 50, 1e-4


def topic_of(text: Column) -> Column:
    """A coarse topic from what a text holds: licence terms, tables, contact data, or prose."""
    legal = [text.contains(part) for part in ("icensed under", "ights reserved", "opyright")]
    contact = text.contains("@") & text.rlike(r"[\w.]@[\w-]+\.\w") | text.contains("+") & text.rlike(r"\+\d[\d ()-]{7}")
    return (F.when(legal[0] | legal[1] | legal[2], "legal").when(text.contains(" | ") & text.rlike(r" \| [^|\n]* \| "), "tables")
            .when(contact, "contacts").otherwise("prose"))


def factor(factors: dict[str, float], value: Column) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in factors.items() for x in pair)), value)


def fitted(totals: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors for rows and columns under which a small table has the wanted sums."""
    a, b = np.ones(len(rows)), np.ones(len(columns))
    for _ in range(200):
        a = np.divide(rows, totals @ b, out=np.ones_like(a), where=totals @ b > 0)
        b = np.divide(columns, a @ totals, out=np.ones_like(b), where=a @ totals > 0)
    return a, b


def targets(shares: dict[str, float], totals: np.ndarray) -> np.ndarray:
    """Shares of the values that occur; the last total is that of all others, which keep theirs."""
    totals = totals / totals.sum()
    wanted = np.array([*shares.values(), 0.0]) * (totals > 0)
    return wanted / (wanted.sum() or 1) * (1 - totals[-1]) + np.append(np.zeros(len(shares)), totals[-1])


def scarce(shares: dict[str, float], totals: np.ndarray, least: float) -> list[str]:
    """The values whose target would leave less than this share of all tokens.  Targets grow as others are
    taken out, so this is repeated until none is added."""
    found: list[str] = []
    while True:
        left = {v: w for v, w in shares.items() if v not in found and totals[list(shares).index(v)] > 0}
        new = [v for v, w in left.items() if totals[list(shares).index(v)] < least * totals.sum() * w / sum(left.values())]
        if not new or len(new) == len(left):
            return found
        found += new


def mix_to_targets(docs: DataFrame, topic: Column | None = None, languages: dict[str, float] = LANGUAGE_SHARES,
                   topics: dict[str, float] = TOPIC_SHARES, source_power: float = SOURCE_POWER,
                   kept_share: float | None = None, least_kept: float = LEAST_KEPT) -> DataFrame:
    """The drawn documents with all their columns and ``_mix``: language and topic as far as they have
    targets, tokens, weight (raked, 1 on average; null outside of the fit) and probability."""
    docs = docs.drop("_mix")
    text = F.coalesce("text", F.lit(""))
    solid = F.btrim(text, F.lit(BLANKS))
    tokens = F.when(solid == "", 0).otherwise(F.size(F.split(solid, f"[{BLANKS}]+")))
    named = lambda value, shares: F.when(value.isin(*shares), value).otherwise(OTHER)
    topic = topic_of(text) if topic is None else topic
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    # The document is one column, so that none of its columns can clash with those added here.
    marked = docs.select(F.struct("*").alias("doc"), F.struct(F.coalesce("source", F.lit(OTHER)).alias("source"), named(F.col("lang"), languages).alias("lang"),
                                                              named(topic, topics).alias("group")).alias("cell"), tokens.alias("tokens"), key.alias("drawn"))

    def mixed(rows: DataFrame, weight: Column, probability: Column) -> DataFrame:
        value = lambda name: F.when(F.col(f"cell.{name}") != OTHER, F.col(f"cell.{name}"))
        return rows.select("doc.*", F.struct(value("lang").alias("lang"), value("group").alias("topic"), "tokens", weight.alias("weight"),
                                             probability.alias("probability")).alias("_mix"))

    cells = stored(marked.groupBy("cell").agg(F.sum("tokens").alias("tokens")).where("tokens > 0").select("cell.*", "tokens"), "cells")
    names = [*languages, OTHER], [*topics, OTHER]

    def matrix(rows: DataFrame) -> np.ndarray:
        """Sums by language and topic."""
        out = np.zeros((len(names[0]), len(names[1])))
        for lang, group, n in rows.groupBy("lang", "group").agg(F.sum("tokens")).collect():
            out[names[0].index(lang), names[1].index(group)] = n
        return out

    everything = matrix(cells)
    if not everything.any():
        return mixed(marked, F.lit(None).cast("double"), F.lit(1.0))
    fit = cells
    for column, shares, totals in (("lang", languages, everything.sum(1)), ("group", topics, everything.sum(0))):
        fit = fit.where(~F.col(column).isin(scarce(shares, totals, least_kept)))
    sources = stored(fit.groupBy("source").agg(F.sum("tokens").alias("total"), F.collect_list(F.struct("lang", "group", "tokens")).alias("cells")), "sources")
    counts = matrix(fit)
    own, total = F.pow("total", F.lit(source_power)), sources.agg(F.sum(F.pow("total", F.lit(source_power)))).first()[0] or 1.0

    want = targets(languages, counts.sum(1)), targets(topics, counts.sum(0))
    a, b = np.ones(len(names[0])), np.ones(len(names[1]))
    for _ in range(MOST_ROUNDS):
        by_lang, by_topic = dict(zip(names[0], a.tolist(), strict=True)), dict(zip(names[1], b.tolist(), strict=True))
        cell = lambda c: factor(by_lang, c.lang) * factor(by_topic, c.group)
        scale = own / F.lit(total) / F.aggregate("cells", F.lit(0.0), lambda s, c: s + c.tokens * cell(c))
        table = matrix(sources.select(scale.alias("scale"), F.explode("cells").alias("c")).select("c.lang", "c.group", (F.col("scale") * F.col("c.tokens")).alias("tokens")))
        now = a[:, None] * table * b
        if abs(now.sum(1) - want[0]).max() < CLOSE and abs(now.sum(0) - want[1]).max() < CLOSE:
            break
        a, b = fitted(table, *want)

    weights = stored(sources.select("source", F.explode(F.transform("cells", lambda c: F.struct(
        c.lang.alias("lang"), c.group.alias("group"), c.tokens.alias("tokens"), (scale * cell(c) * float(counts.sum())).alias("weight")))).alias("c"))
        .select("source", "c.*"), "weights")
    # The probability is the weight times a level; try levels in one pass and read between them.
    levels = np.geomspace(1e-6, 1e3, 241)
    kept = np.array(weights.agg(*(F.coalesce(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.lit(float(x)) * F.col("weight"))), F.lit(0.0)) for x in levels)).first(), float)
    if kept_share is None:
        level = max(float(levels[kept >= (1 - MOST_LACKING) * levels * kept[0] / levels[0]].max()), float(np.interp(least_kept * counts.sum(), kept, levels)))
    else:
        level = float(np.interp(kept_share * counts.sum(), kept, levels))
    chances = weights.select(F.struct("source", "lang", "group").alias("known"), "weight")
    probability = F.coalesce(F.least(F.lit(1.0), F.lit(level) * F.col("weight")), F.lit(1.0))
    return mixed(marked.join(chances, F.col("cell") == F.col("known"), "left").where(F.col("drawn") < probability), F.col("weight"), probability)


def reached_shares(drawn: DataFrame, languages: dict[str, float] = LANGUAGE_SHARES, topics: dict[str, float] = TOPIC_SHARES) -> DataFrame:
    """One row per language and topic with a target: ``margin``, ``value``, ``wanted`` and ``reached``, its
    share of the tokens in a sample from ``mix_to_targets``."""
    total = drawn.agg(F.sum("_mix.tokens").alias("total"))
    parts = []
    for margin, shares in (("lang", languages), ("topic", topics)):
        wanted = drawn.sparkSession.createDataFrame([(v, float(w) / sum(shares.values())) for v, w in shares.items()], "value string, wanted double")
        found = drawn.groupBy(F.col(f"_mix.{margin}").alias("value")).agg(F.sum("_mix.tokens").alias("tokens"))
        parts.append(wanted.join(found, "value", "left").join(F.broadcast(total)).select(
            F.lit(margin).alias("margin"), "value", "wanted", F.try_divide(F.coalesce("tokens", F.lit(0)), "total").alias("reached")))
    return parts[0].union(parts[1])
