"""Rule statistics of documents and an isolation forest that finds odd ones.

``rule_statistics`` counts words, symbols, repeated lines and repeated word
windows of every text. ``fit_forest`` grows random trees over those counts,
``calibrate`` picks the path-length score above which a document is anomalous
from labelled rows, and ``quality_verdicts`` applies rules and forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

FEATURES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
            "distinct_share", "words_per_line", "upper_share", "digit_share"]
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"


def _count_of(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(codes) < 4:
        return 0
    # Pairs are renumbered first, so the combined number fits 64 bits for any text.
    _, pairs = np.unique(codes[:-1] * distinct + codes[1:], return_inverse=True)
    _, which, counts = np.unique(pairs[:-1] * distinct + codes[2:],
                                 return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= again
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple:
    """Counts and features of one UTF-8 text, in the order of ``STATISTICS``."""
    words = text.split()  # bytes.split cuts at space and \t \n \v \f \r only
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    joined = b"".join(words)
    # Every byte but the continuation bytes of UTF-8 starts a code point.
    chars = int(np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80))
    symbols = _count_of(text, SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = _repeated_words(codes, len(numbers))
    n, c = max(len(words), 1), max(chars, 1)
    features = [math.log1p(len(words)), c / n, symbols / c, dup_lines / max(len(lines), 1),
                repeated / n, len(numbers) / n, math.log1p(n / max(len(lines), 1)),
                _count_of(joined, UPPER) / c, _count_of(joined, DIGITS) / c]
    return len(words), chars, symbols, dup_lines, repeated, features


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the five counts and the ``features`` array.

    Words are runs without space, tab, line feed, vertical tab, form feed or
    carriage return. A null text has no words and zero counts. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t or b"") for t in batch.column(1).to_pylist()]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 pa.array(columns[5], pa.list_(pa.float64()))],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "features"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, (
        f"id {id_type}, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, features array<double>")
    ).withColumnRenamed("id", id_col)


@dataclass
class Forest:
    """Random trees as flat arrays; ``threshold`` separates odd scores from usual ones."""
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray
    usual: float
    threshold: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, from 0 (usual) to 1 (isolated at once)."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, child, length in zip(self.feature, self.cut, self.child, self.length):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = child[node, (x[rows, feature[node]] >= cut[node]).astype(np.int64)]
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)

    @property
    def depth(self) -> int:
        return int(math.log2(self.feature.shape[1] + 1)) - 1


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 128,
               subsample: int = 256, depth: int = 8, seed: int = 11) -> Forest:
    """Grow random trees over usual ``rows`` inside the box ``low`` to ``high``.

    Cuts are drawn over the range that the whole corpus spans, so a region
    that usual documents leave empty ends its path early.
    """
    rng = np.random.default_rng(seed)
    nodes = 2 ** (depth + 1) - 1
    feature, cut = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), -np.inf)
    child, length = np.zeros((trees, nodes, 2), np.int64), np.zeros((trees, nodes))
    for t in range(trees):
        sample = rows[rng.choice(len(rows), min(subsample, len(rows)), replace=False)]
        stack = [(0, 0, sample, low.copy(), high.copy())]
        while stack:
            node, level, part, lo, hi = stack.pop()
            open_features = np.flatnonzero(hi > lo)
            if level == depth or len(part) < 2 or not len(open_features):
                child[t, node] = node
                length[t, node] = level + _expected_path(len(part))
                continue
            f = rng.choice(open_features)
            at = rng.uniform(lo[f], hi[f])
            feature[t, node], cut[t, node] = f, at
            child[t, node] = 2 * node + 1, 2 * node + 2
            right = part[:, f] >= at
            below, above = hi.copy(), lo.copy()
            below[f], above[f] = at, at
            stack.append((2 * node + 1, level + 1, part[~right], lo, below))
            stack.append((2 * node + 2, level + 1, part[right], above, hi))
    return Forest(feature, cut, child, length, _expected_path(subsample))


def _scored(statistics: DataFrame, forest: Forest) -> DataFrame:
    @F.pandas_udf("double")
    def score(features):
        return pd.Series(forest.scores(np.stack(features.to_numpy())))

    return statistics.withColumn("anomaly", score("features"))


def calibrate(forest: Forest, labelled: DataFrame, good_weight: float = 10.0) -> Forest:
    """Set the threshold with the least cost over ``labelled`` rows (``features``,
    ``quality`` 0 or 1): the share of bad rows kept plus ``good_weight`` times the
    share of good rows lost. Only counts per 1,000 score steps reach the driver."""
    steps = (_scored(labelled, forest).groupBy(F.floor(F.col("anomaly") * 1000).alias("step"))
             .agg(F.count_if(F.col("quality") == 1).alias("good"),
                  F.count_if(F.col("quality") == 0).alias("bad")).collect())
    good, bad = np.zeros(1003), np.zeros(1003)
    for row in steps:
        good[int(row.step)], bad[int(row.step)] = row.good, row.bad
    lost = good[::-1].cumsum()[::-1] / max(good.sum(), 1)
    missed = np.r_[0, bad.cumsum()[:-1]] / max(bad.sum(), 1)
    cost = good_weight * lost + missed
    forest.threshold = float(np.flatnonzero(cost == cost.min())[-1]) / 1000
    return forest


def quality_verdicts(docs: DataFrame, labels: DataFrame, sample_rows: int = 16384,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: rule counts, ``base_failed``, ``anomaly`` score and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). The forest is
    grown on at most ``sample_rows`` good labelled documents, picked by a hash of
    their id; the cut ranges and the threshold use all rows. Texts with fewer
    than 50 words, or with more than half of their words in repeated three-word
    windows, fail the base rules. Without labels only the base rules decide. A
    null or empty text fails them; repeated rows get equal verdicts.
    """
    statistics = reliable_checkpoint(rule_statistics(docs, id_col, text_col))
    base_failed = ((F.col("n_words") < 50)
                   | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    checked = statistics.withColumn("base_failed", base_failed)
    marks = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy(F.col("doc_id").alias("label_id")).agg(F.min("quality").alias("quality")))
    labelled = (checked.where(~F.col("base_failed"))
                .join(marks, F.col(id_col) == F.col("label_id")).select(id_col, "features", "quality"))
    sample = (labelled.where("quality = 1").orderBy(F.xxhash64(id_col)).limit(sample_rows)
              .select("features").toPandas())
    if sample.empty:
        return (checked.withColumn("anomaly", F.lit(0.0)).withColumn("kept", ~F.col("base_failed"))
                .drop("features"))
    span = statistics.select(*(f(F.col("features")[i]).alias(f"{f.__name__}{i}")
                               for f in (F.min, F.max) for i in range(len(FEATURES)))).first()
    forest = calibrate(fit_forest(np.stack(sample["features"].to_numpy()),
                                  np.array(span[:len(FEATURES)]), np.array(span[len(FEATURES):])),
                       labelled)
    return (_scored(checked, forest)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < forest.threshold))
            .drop("features"))
