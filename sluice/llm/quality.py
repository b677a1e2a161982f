"""A document quality classifier trained by two views that teach each other.

The first view sees what the text is made of: how its three-byte runs are
distributed. The second sees the page around it: language, source, length and
layout figures such as line lengths or the share of capitals. Both start from
the same labelled documents. In each round, each view labels the unlabelled
documents that it is surest of, and the other learns from them too. At the
end, both scores are calibrated on labelled documents held back from training
and combined.

Training uses bounded samples; scoring covers every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.word_lists import split_words, sums_between
from sluice.session import limit_text_batches, ship_package

RUNS = 512  # buckets of three-byte runs
LANGUAGES, SOURCES = 8, 24  # buckets of languages and sources
SLICE = 1_000_000  # bytes of text whose features are worked out at a time


def _text_features(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of hashed three-byte runs (as square roots) and how concentrated they are."""
    n = len(offsets) - 1
    runs = (codes[:-2].astype(np.int32) * 961 + codes[1:-1] * 31 + codes[2:]) % RUNS
    owners = np.repeat(np.arange(n), np.diff(offsets))
    inside = np.ones(len(runs), bool)  # runs that end in the next document don't count
    for back in (1, 2):
        inside[offsets[1:][offsets[1:] >= back] - back] = False
    counts = np.bincount((owners * RUNS + runs)[inside], minlength=n * RUNS).reshape(n, RUNS).astype(np.float32)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.column_stack([np.sqrt(shares), np.sqrt((shares ** 2).sum(axis=1))])


def _page_features(texts: pa.Array, codes: np.ndarray, offsets: np.ndarray, language: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Stored fields and layout figures of each page."""
    from xxhash import xxh32_intdigest

    n, size = len(texts), np.maximum(np.diff(offsets), 1)
    share = lambda hits: sums_between(hits, offsets) / size
    upper, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
    letter = upper | (codes >= 97) & (codes <= 122) | (codes >= 128)
    blank = (codes == 32) | (codes >= 9) & (codes <= 13)
    starts, numbers, _ = split_words(texts)
    words = np.maximum(np.diff(starts), 1)
    owners = np.repeat(np.arange(n), np.diff(starts))
    distinct = np.bincount(np.unique(owners * (int(numbers.max(initial=0)) + 1) + numbers) // (int(numbers.max(initial=0)) + 1), minlength=n)
    stated = pc.fill_null(pc.cast(n_chars, pa.float64()), 0.0).to_numpy(zero_copy_only=False)
    figures = [np.log1p(np.maximum(stated, 0)) / 10, share(upper), share(digit), share(~(letter | digit | blank)), share(blank),
               np.log(size / words) / 3, np.log1p(sums_between(codes == 10, offsets) / words), distinct / words, np.sqrt(distinct / words) / np.log1p(words)]
    one_hot = np.zeros((n, LANGUAGES + SOURCES))
    for column, first, buckets in ((language, 0, LANGUAGES), (source, LANGUAGES, SOURCES)):
        values = pc.fill_null(column.cast(pa.string()), "").dictionary_encode()
        bucket = np.array([xxh32_intdigest(v) % buckets for v in values.dictionary.to_pylist()] or [0])
        one_hot[np.arange(n), first + bucket[values.indices.to_numpy(zero_copy_only=False)]] = 1
    return np.column_stack([*figures, one_hot]).astype(np.float32)


def features(text: pa.Array, language: pa.Array, source: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both views of a batch of documents, from their whole texts."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    views, start = [], 0
    while start < len(text):
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        some = text.slice(start, end - start)
        offsets = np.concatenate([[0], ends[start:end] - before])
        codes = np.frombuffer("".join(some.to_pylist()).encode() + b"\n\n", np.uint8)
        page = _page_features(some, codes[:-2], offsets, *(c.slice(start, end - start) for c in (language, source, n_chars)))
        views.append((_text_features(codes, offsets), page))
        start = end
    if not views:
        return np.empty((0, RUNS + 1), np.float32), np.empty((0, 9 + LANGUAGES + SOURCES), np.float32)
    return np.concatenate([v[0] for v in views]), np.concatenate([v[1] for v in views])


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))]).astype(np.float64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Weights, the constant last, of a ridge-penalised logistic regression by Newton's method.

    Two imagined documents without features, one of each class, keep the
    scores finite when only one class or no document is given.
    """
    x = np.vstack([_with_constant(x), np.eye(1, x.shape[1] + 1, x.shape[1]).repeat(2, axis=0)])
    y = np.concatenate([y, [0.0, 1.0]])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
        w -= step * min(1.0, 10 / (np.abs(step).max() + 1e-9))
    return w


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, their calibration (slope, constant) and the least score to keep a document."""

    views: tuple[np.ndarray, np.ndarray]
    calibration: tuple[np.ndarray, np.ndarray]
    least: float = 0.5

    def scores(self, *views: np.ndarray) -> np.ndarray:
        """Probability of good quality: both calibrated views, averaged as log-odds."""
        odds = [(_with_constant(x) @ w) * c[0] + c[1] for x, w, c in zip(views, self.views, self.calibration)]
        return 1 / (1 + np.exp(-np.clip(sum(odds) / 2, -30, 30)))


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray],
             rounds: int = 4, share: float = 0.1, sure: float = 0.95, penalty: float = 0.05) -> QualityModel:
    """Train both views; in each round each may hand ``share`` of the pool, if it is ``sure``, to the other."""
    held = np.arange(len(y)) % 5 == 4  # for calibration
    pool_size = len(pool[0])
    taught = [np.full(pool_size, -1.0), np.full(pool_size, -1.0)]  # labels that each view has got from the other
    weights = []
    for turn in range(rounds + 1):
        weights = []
        for view in (0, 1):
            use = taught[view] >= 0
            weights.append(fit_logistic(np.vstack([labelled[view][~held], pool[view][use]]),
                                        np.concatenate([y[~held], taught[view][use]]), penalty))
        if turn == rounds or not pool_size:
            break
        for view in (0, 1):
            p = 1 / (1 + np.exp(-np.clip(_with_constant(pool[view]) @ weights[view], -30, 30)))
            other = taught[1 - view]
            # as many of each class as its share of the labels, so that the common class doesn't crowd out the other
            for label, confidence, part in ((1.0, p, y[~held].mean() if (~held).any() else 0.5), (0.0, 1 - p, 1 - y[~held].mean() if (~held).any() else 0.5)):
                order = np.argsort(-np.where(other < 0, confidence, -1), kind="stable")[:int(np.ceil(share * part * pool_size))]
                other[order[(confidence[order] >= sure) & (other[order] < 0)]] = label
    calibration = []
    for view in (0, 1):
        odds = _with_constant(labelled[view][held]) @ weights[view]
        calibration.append(fit_logistic(odds[:, None], y[held], 1e-3))
    return QualityModel(tuple(weights), tuple(calibration))


def train_quality_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 4_000, most_unlabelled: int = 4_000) -> QualityModel:
    """Fit a model on at most ``most_labelled`` rows of ``labels`` (doc_id, quality 0 or 1) and as many others as stated.

    Samples are drawn by a hash of doc_id. ``docs`` has doc_id, text, lang,
    source and n_chars. Rows without doc_id or quality don't teach; without
    any labels, all documents score alike.
    """
    ship_package(docs.sparkSession)
    drawn = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    others = docs.select("doc_id").filter("doc_id is not null").join(labels.select("doc_id"), "doc_id", "left_anti").distinct()
    ids = drawn(known, most_labelled).union(drawn(others, most_unlabelled).withColumn("label", F.lit(-1)))

    def view(batches):
        for batch in batches:
            text, page = features(*(batch.column(c) for c in ("text", "lang", "source", "n_chars")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), *(pa.array([row.tobytes() for row in x], pa.binary()) for x in (text, page))],
                names=["doc_id", "label", "text_view", "page_view"])

    # at most most_labelled + most_unlabelled ids are broadcast, and as many short vectors come back
    sample = (docs.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(ids), "doc_id")
              .mapInArrow(view, "doc_id long, label int, text_view binary, page_view binary").toArrow())
    sample = sample.sort_by("doc_id")
    y = sample.column("label").to_numpy()
    matrix = lambda name, width: np.frombuffer(b"".join(sample.column(name).to_pylist()), np.float32).reshape(-1, width)
    text, page = matrix("text_view", RUNS + 1), matrix("page_view", 9 + LANGUAGES + SOURCES)
    return co_train((text[y >= 0], page[y >= 0]), y[y >= 0].astype(float), (text[y < 0], page[y < 0]))


def quality_score(model: QualityModel) -> Column:
    """Score from 0 to 1 of the row's text, lang, source and n_chars; null and blank texts score 0."""

    @F.arrow_udf("double")
    def score(text: pa.Array, language: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array(model.scores(*features(text, language, source, n_chars)))

    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return F.when(blank, 0.0).otherwise(score("text", "lang", "source", "n_chars"))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``docs`` with quality (0 to 1) and kept (false for those to reject); such columns are replaced."""
    ship_package(docs.sparkSession)
    limit_text_batches(docs.sparkSession)
    return docs.withColumn("quality", quality_score(model)).withColumn("kept", F.col("quality") >= model.least)
