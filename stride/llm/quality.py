"""Quality rules combined by weak supervision.

Each rule votes for or against a document or abstains. How often the rules
agree tells how accurate each is (expectation-maximisation, without labels),
and a document is kept if its votes make good quality the likelier case.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches

SYMBOLS = b"#*$%&|<>"

#: Bytes of letters and digits: those of ASCII and all beyond it.
LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
            " n_lines long, n_distinct_words long, n_marks long")


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES``; a null text has none of anything.

    Words are runs of anything but ASCII white space. A repeated line equals
    an earlier line of the text that has a word; repeated words lie in a
    window of three words that occurs twice or more; marks are
    punctuation and symbols.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0,) * 8
    joined = b"".join(words)
    chars = len(joined) - int(np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) == 0x80))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    repeated = 0
    if len(words) > 3:
        # Pairs are numbered first, so that a window's number stays within 64 bits.
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        windows = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        twice = windows[2][windows[1]] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k:len(words) - 2 + k] |= twice
        repeated = int(covered.sum())
    return (len(words), chars, sum(joined.count(s) for s in SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), len(number), len(joined.translate(None, LETTERS)))


def measures(text: Column) -> Column:
    """The counts of a text column, as a struct."""
    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURES.split(",")]
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return measured(text)


def failed_base(m: Column) -> Column:
    """Texts that no vote can save: under 50 words, or more than half of the words repeated."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def votes(m: Column) -> list[Column]:
    """Each rule's vote on measured texts: 1 for, -1 against, 0 for none."""
    def rule(against: Column, favour: Column) -> Column:
        return F.when(against, -1).when(favour, 1).otherwise(0)

    words = F.greatest(m["n_words"], F.lit(1))
    length = m["word_chars"] / words
    symbols = m["n_symbols"] / words
    repeated = m["n_repeat_words"] / words
    lines = m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))
    marks = m["n_marks"] / F.greatest(m["word_chars"], F.lit(1))
    variety = m["n_distinct_words"] / F.sqrt(words)
    return [
        rule((length < 2.5) | (length > 12), (length >= 3) & (length <= 10)),
        rule(symbols > 0.1, symbols <= 0.02),
        rule(marks > 0.1, marks <= 0.06),
        rule(repeated > 0.2, repeated <= 0.05),
        rule(lines > 0.3, lines <= 0.1),
        rule(variety < 3, variety > 5),
    ]


@dataclass(frozen=True)
class VoteModel:
    """How likely a document is good before the votes, and how often each rule that votes is against good and bad ones."""

    prior: float
    against_good: tuple[float, ...]
    against_bad: tuple[float, ...]

    def probability(self, cast: list[Column]) -> Column:
        """The posterior probability of good quality, given each rule's vote; one that abstains changes nothing."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for vote, good, bad in zip(cast, self.against_good, self.against_bad):
            odds = odds + (F.when(vote < 0, math.log(good / bad))
                           .when(vote > 0, math.log((1 - good) / (1 - bad))).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_votes(docs: DataFrame, rounds: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from the votes on all rows of ``docs`` that the base checks leave open.

    ``docs`` has the struct ``measured``. Expectation-maximisation starts
    from documents that no rule is against as the good ones. A rule that
    seems to be against good documents more often than against bad ones
    counts for nothing, so a corpus without bad documents does not turn the
    votes around. Only the number of documents with each combination of votes
    leaves the executors: three to the number of rules at most.
    """
    cast = votes(F.col("measured"))
    names = [f"rule_{i}" for i in range(len(cast))]
    table = (docs.where(~failed_base(F.col("measured"))).select(*[v.alias(n) for v, n in zip(cast, names)])
             .groupBy(*names).count().toPandas().sort_values(names))
    many = table["count"].to_numpy(float)
    vote = table[names].to_numpy(int).reshape(-1, len(names))
    against, voted = (vote < 0).astype(float), (vote != 0).astype(float)
    good = np.where(against.any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        prior = float((many @ good + 1) / (many.sum() + 2))
        # Half a document with each vote is added, so that no share is 0 or 1.
        (no_good, all_good), (no_bad, all_bad) = (
            (weight @ against + 0.5, weight @ voted + 1) for weight in (many * good, many * (1 - good)))
        either = (no_good + no_bad) / (all_good + all_bad)
        sound = no_bad / all_bad > no_good / all_good
        on_good, on_bad = np.where(sound, no_good / all_good, either), np.where(sound, no_bad / all_bad, either)
        odds = (math.log(prior / (1 - prior)) + against @ np.log(on_good / on_bad)
                + (voted - against) @ np.log((1 - on_good) / (1 - on_bad)))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return VoteModel(prior, tuple(on_good.tolist()), tuple(on_bad.tolist()))


def verdicts(measured: DataFrame, model: VoteModel) -> DataFrame:
    """``measured`` plus ``base_failed``, ``probability`` and ``kept``."""
    m = F.col("measured")
    return (measured.withColumn("base_failed", failed_base(m))
            .withColumn("probability", model.probability(votes(m)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all their columns.

    Texts are measured once to learn the rules' accuracies and once to
    decide, which costs less than moving them. Null and short texts go;
    repeated rows stay or go together; an empty table stays empty.
    """
    bound_batches(docs.sparkSession)
    measured = docs.select(F.struct("*").alias("doc"), measures(F.col("text")).alias("measured"))
    return verdicts(measured, fit_votes(measured)).where("kept").select("doc.*")
