"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.words import slices

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (1, 2, 3)
BLOCK_POINTS = 1 << 18
# Labelled documents a model is fitted on, per language; the others of that language are left out of the fit.
SAMPLE_DOCS = 5000
SMOOTHING = 0.5
# Texts whose likeliest language is less probable are of no language the model knows.
MIN_SCORE = 0.5
# A text's fit is the median over windows of so many characters, so that codes or quotes in it do not decide.
WINDOW = 32
# How far, in log probability a letter, a text may fit worse than nearly all labelled ones; few letters may vary more.
MARGIN, SHORT_MARGIN = 3.0, 10.0


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a text column, and where each row starts (one more at the end).

    Texts are lower-cased; everything but letters is 0.  Two zeros behind each row keep n-grams within it.
    """
    texts = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    at = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False) + 2)]).astype(np.int64)
    points = np.frombuffer("\n\n".join([*texts.to_pylist(), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points * _letters()[points], at


def features(points: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Buckets of the n-grams of :func:`letters`, a block at a time, so that a long text takes no more memory.

    Yields an array with a row for each n and a column for each code point, the first text row of the block, and
    the columns where that row and the next ones begin.
    """
    for low in range(0, len(points), BLOCK_POINTS):
        high = min(low + BLOCK_POINTS, len(points))
        found = np.empty((len(SIZES), high - low), np.int32)
        for row, n in enumerate(SIZES):
            gram = points[low:high] + np.uint32(n)
            for k in range(1, n):
                gram *= np.uint32(0x9E3779B1)
                ahead = points[low + k:high + k]
                gram[:len(ahead)] += ahead
            gram = (gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            found[row] = np.where(points[low:high] > 0, gram >> np.uint32(32 - 15), BUCKETS)
        first = int(np.searchsorted(at, low, "right")) - 1
        yield found, first, np.maximum(at[first:np.searchsorted(at, high)] - low, 0)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of every bucket (one more, for n-grams that start at no letter: 0) per language.

    ``usual`` is the fit (mean log probability a letter) that nearly all labelled texts of a language reach.
    """

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    usual: np.ndarray | None = None

    def _windows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first window of each row, and for each window its log probability by language and its letters."""
        points, at = letters(column)
        n = -(-np.diff(at) // WINDOW)
        first = np.cumsum(n) - n
        cuts = np.append(np.repeat(at[:-1] - first * WINDOW, n) + np.arange(n.sum()) * WINDOW, at[-1])
        sums, sizes = np.zeros((len(cuts) - 1, len(self.weights))), np.zeros(len(cuts) - 1, np.int64)
        for grams, low, starts in features(points, cuts):
            here = slice(low, low + len(starts))
            sizes[here] += np.add.reduceat((grams[0] < BUCKETS).astype(np.int64), starts)
            for k, weights in enumerate(self.weights):
                sums[here, k] += np.add.reduceat(weights[grams].sum(axis=0), starts)
        return first, sums, sizes

    def _likeliest(self, first: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of each row, its probability (0 without letters), and the row's letters."""
        scores = self.prior + np.add.reduceat(sums, first, axis=0)
        n_letters = np.add.reduceat(sizes, first)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1)
        return scores.argmax(axis=1), np.where(n_letters > 0, share, 0.0), n_letters

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each row and its probability; a text without letters is unknown, with 0."""
        best, share, n_letters = self._likeliest(*self._windows(column))
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, n_letters)], share

    def fit(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of each row (its place), its probability, the row's letters, and how well it fits.

        The probability only compares the languages with one another.  The fit is low for a text that is in none.
        """
        first, sums, sizes = self._windows(column)
        best, share, n_letters = self._likeliest(first, sums, sizes)
        row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(sizes))))
        row, sums, sizes = row[sizes > 0], sums[sizes > 0], sizes[sizes > 0]
        fits = sums[np.arange(len(row)), best[row]] / sizes
        fits = fits[np.lexsort((fits, row))]
        low, high = np.searchsorted(row, np.arange(len(first))), np.searchsorted(row, np.arange(len(first)), "right")
        return best, share, n_letters, np.append(fits, -np.inf)[np.where(high > low, (low + high) // 2, len(fits))]

    def knows(self, column: pa.Array, min_score: float) -> np.ndarray:
        """Whether each row is in one of the languages: likely enough, and no much worse fit than labelled texts."""
        best, share, n_letters, fit = self.fit(column)
        known = (n_letters > 0) & (share >= min_score)
        if self.usual is None:
            return known
        return known & (fit >= self.usual[best] - MARGIN - SHORT_MARGIN / np.sqrt(np.maximum(n_letters, 1)))


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """The weights of :class:`LanguageModel` for smoothed counts, a row for each language."""
    return np.pad(np.log(counts / counts.sum(axis=1, keepdims=True)), ((0, 0), (0, 1)))


def _usual_fit(sample: DataFrame, languages: list[str], table: np.ndarray) -> np.ndarray:
    """The fit that 95 % of the texts of each language reach when their own n-grams are taken out of the counts."""
    sent = sample.sparkSession.sparkContext.broadcast((languages, table))

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = sent.value
        for batch in slices(batches):
            found = []
            for row, lang in enumerate(batch.column("lang").to_pylist()):
                text = batch.column("text").slice(row, 1)
                own = sum(np.bincount(grams.ravel(), minlength=BUCKETS + 1)[:BUCKETS] for grams, *_ in features(*letters(text)))
                others = table[languages.index(lang)] - own
                found.append(LanguageModel([lang], np.zeros(1), _log_shares(others[None])).fit(text)[-1][0])
            yield pa.record_batch([batch.column("lang"), pa.array(found, pa.float64())], ["lang", "fit"])

    usual = sample.mapInArrow(fits, "lang string, fit double").where(F.col("fit") > float("-inf")).groupBy("lang").agg(
        F.percentile_approx("fit", 0.05).alias("fit"))
    found = {r.lang: r.fit for r in usual.collect()}
    return np.array([found.get(lang, -np.inf) for lang in languages])


def fit_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """A model of the languages in ``lang``, or None if no row has both a text and a label.

    About ``sample_docs`` documents of each language are used, chosen by a hash
    of their text, so that a rare language counts in full.  The counts that
    come to the driver are at most ``BUCKETS`` numbers a language.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]))])
    spot = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(spot < F.element_at(share, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            row_lang = np.array(batch.column("lang").to_pylist(), object)
            for grams, first, starts in features(*letters(batch.column("text"))):
                here = np.repeat(row_lang[first:first + len(starts)], np.diff(starts, append=grams.shape[1]))
                for lang in set(row_lang[first:first + len(starts)]):
                    own = np.bincount(grams[:, here == lang].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                    counts[lang] = counts.get(lang, 0) + own
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen])],
                                  ["lang", "bucket", "n"])

    totals = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    place = {lang: k for k, lang in enumerate(languages)}
    for lang, bucket, n in totals.collect():
        table[place[lang], bucket] += n
    seen = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(seen / seen.sum()), _log_shares(table), _usual_fit(sample, languages, table))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A null text and one without letters are ``und`` with score 0, and so is
    every text when there is no model.  Columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages, score = sent.value.predict(batch.column("text"))
            yield pa.record_batch([*batch.columns, pa.array(languages, pa.string()), pa.array(score)],
                                  [*batch.schema.names, "lang_pred", "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language is known with ``min_score`` or more.

    Texts that fit their likeliest language far worse than the labelled texts do are in none that the model knows.
    Without a model (no document has a label), every text with a letter stays.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column("text")
            if sent.value:
                yield batch.filter(pa.array(sent.value.knows(text, min_score)))
            else:
                points, at = letters(text)
                before = np.concatenate([[0], np.cumsum(points != 0)])
                yield batch.filter(pa.array(np.diff(before[at]) > 0))

    return docs.mapInArrow(keep, docs.schema)
