"""Language identification by nearest centroid.

A text is a vector of character n-gram weights (TF-IDF, hashed, of unit
length). Each language has several centroids, found by clustering its
training texts; a text takes the language of the centroid with the highest
cosine, and is rejected if it lies further from it than the training texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches
from stride.session import shared_root

DIMENSIONS = 4096
NGRAMS = (1, 2, 3)

UNKNOWN = "und"


#: Whether each code point is a letter. A plain value travels with the functions that use it to executors without this package.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the text's character n-grams; None if it has no letter.

    Letters are lower-cased; everything between two words counts as one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = LETTERS[points]
    if not letter.any():
        return None
    points = np.where(letter, points, 32)
    points = np.concatenate(([32], points[letter | np.append(letter[1:], True)], [32])).astype(np.uint32)
    counts = np.zeros(DIMENSIONS, np.float32)
    for n in NGRAMS:
        mixed = np.full(max(0, len(points) - n + 1), n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ points[k:len(points) - n + 1 + k]) * np.uint32(2654435761)
            mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed % DIMENSIONS, minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of every language, the weight of each n-gram, and the least cosine that counts as near."""

    languages: list[str]        # of each centroid
    centroids: np.ndarray
    weights: np.ndarray
    nearest: np.ndarray         # least cosine, for each centroid

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang``, ``score`` (the cosine, 0 to 1) and ``rejected`` of each text."""
        lang, score, rejected = [], [], []
        for text in texts:
            counts = ngram_counts(text)
            if counts is None or not self.languages:
                lang.append(UNKNOWN), score.append(0.0), rejected.append(True)
                continue
            vector = np.log1p(counts) * self.weights
            cosines = self.centroids @ (vector / max(float(np.linalg.norm(vector)), 1e-12))
            best = int(np.argmax(cosines))
            lang.append(self.languages[best])
            score.append(float(min(1.0, max(0.0, cosines[best]))))
            rejected.append(bool(cosines[best] < self.nearest[best]))
        return pd.DataFrame({"lang": lang, "score": score, "rejected": rejected})


def _cluster(rows: np.ndarray, clusters: int, rounds: int = 12, candidates: int = 64) -> np.ndarray:
    """Spherical k-means; the same for the same rows.

    Each further first centre is the one of some drawn texts that brings all
    texts nearest to a centre, so it stands for many texts and not for an odd one.
    """
    drawn = rows[np.random.default_rng(len(rows)).permutation(len(rows))[:candidates]]
    near = rows @ drawn.T
    centres = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    reached = rows @ centres[0]
    while len(centres) < min(clusters, len(rows)):
        best = int(np.maximum(near - reached[:, None], 0).sum(axis=0).argmax())
        centres.append(drawn[best])
        reached = np.maximum(reached, near[:, best])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                                  for c in range(len(centres))]))
    return centres


def _count_rows(packed: pd.Series) -> np.ndarray:
    """The n-gram counts of some texts, one row each, in an order that does not depend on theirs."""
    return np.frombuffer(b"".join(sorted(map(zlib.decompress, packed))), np.float32).reshape(-1, DIMENSIONS)


def train_language_model(docs: DataFrame, clusters: int = 3, sample_rows: int = 4000,
                         slack: float = 0.5) -> LanguageModel:
    """Learn from the rows of ``docs`` (``text``, ``lang``) that have a language and a letter.

    About ``sample_rows`` texts are learned, the same number of each language,
    chosen by a hash of the text and each learned once, however many copies
    it has. Executors cluster them, one language at a time; only the weights
    and the centroids reach the driver.
    ``slack`` is the part of the training texts' least cosine below which a
    text is rejected. A table without labels gives a model that knows no
    language.
    """
    shared_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    # Only distinct texts are drawn, so copies must not lower the chance of the others.
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    seen = {r["lang"]: max(1, r["texts"]) for r in texts.collect()}
    if not seen:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    share = sample_rows / len(seen)
    chance = F.element_at(F.create_map(*[F.lit(x) for k, n in seen.items() for x in (k, min(1.0, share / n))]), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance * (1 << 30)).distinct()

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = [ngram_counts(t) for t in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "counts": [None if c is None else zlib.compress(c.tobytes(), 1) for c in counts]})

    def spread(own: pd.DataFrame) -> pd.DataFrame:
        texts = (_count_rows(own["counts"]) > 0).sum(axis=0)
        return pd.DataFrame({"rows": [len(own)], "texts": [texts.astype(np.int64).tobytes()]})

    learned = drawn.mapInPandas(counted, "lang string, counts binary").where("counts is not null").checkpoint()
    found = learned.groupBy("lang").applyInPandas(spread, "rows long, texts binary").collect()
    if not found:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    with_ngram = sum(np.frombuffer(r["texts"], np.int64) for r in found)
    weights = (np.log((1 + sum(r["rows"] for r in found)) / (1 + with_ngram)) + 0.1).astype(np.float32)

    def clustered(own: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.log1p(_count_rows(own["counts"])) * weights)
        centres = _cluster(vectors, clusters)
        nearest = slack * float((vectors @ centres.T).max(axis=1).min())
        return pd.DataFrame({"lang": own["lang"].iloc[0], "place": range(len(centres)), "nearest": nearest,
                             "centre": [c.astype(np.float32).tobytes() for c in centres]})

    centres = learned.groupBy("lang").applyInPandas(clustered, "lang string, place int, nearest double, centre binary").collect()
    centres.sort(key=lambda r: (r["lang"], r["place"]))
    return LanguageModel([r["lang"] for r in centres], np.array([np.frombuffer(r["centre"], np.float32) for r in centres]),
                         weights, np.array([r["nearest"] for r in centres]))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for a text column.

    ``und``, 0 and rejected for a null text, one without a letter, or a
    model that knows no language.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text)
