"""Training and threshold calibration for the gradient-boosted trees that classify candidate spans as PII."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    expr,
    inline_outer,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from betaloom.errors import BetaloomError
from betaloom.llm.pii.candidates import candidates
from betaloom.runtime import materialize


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression computing log-odds from ``span.features``, and the minimum log-odds to redact for each kind.

    The model is plain data, so it can be serialized to JSON and reused. A kind without a threshold is never accepted.
    """

    log_odds_sql: str
    thresholds: dict[str, float]

    def scored(self, column: str) -> Column:
        """Score the candidates in ``column``, replacing their features with ``log_odds``."""
        fields = f"span.kind, span.start, span.end, {self.log_odds_sql} AS log_odds"
        return expr(f"transform({column}, span -> struct({fields}))")

    def accepts(self, span: Column) -> Column:
        checks = (
            when(span.kind == kind, span.log_odds >= threshold)
            for kind, threshold in self.thresholds.items()
        )
        return coalesce(*checks, lit(False))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to nested SQL ``if`` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(span.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def calibrate_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """For each kind, pick the threshold with the fewest held-out errors among those that meet ``min_precision``.

    Thresholds are midpoints between adjacent scores. There is no data below the lowest score, so the last threshold is
    0 (even odds) or that score, whichever is lower.
    """
    by_score_desc = Window.partitionBy("kind").orderBy(desc("log_odds"))
    thresholds = (
        scored.groupBy("kind", "log_odds")
        .agg(F.sum("label").alias("right"), F.sum(1 - col("label")).alias("wrong"))
        .select(
            "kind",
            coalesce(
                (col("log_odds") + lead("log_odds").over(by_score_desc)) / 2,
                least("log_odds", lit(0.0)),
            ),
            F.sum("right").over(by_score_desc),
            F.sum("wrong").over(by_score_desc),
        )
        .toDF("kind", "cut", "n_right", "n_wrong")
        .filter(expr("n_right / (n_right + n_wrong)") >= min_precision)
    )
    return dict(
        thresholds.groupBy("kind")
        .agg(expr("max_by(cut, (n_right - n_wrong, n_right))"))
        .collect()
    )


def fit_span_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 6,
    min_precision: float = 0.95,
) -> SpanModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans``, using at most ``max_examples`` rows sampled by hash.

    A candidate is positive if a true span of its kind contains it. A quarter of the texts are held out for calibration.
    """

    def contains_candidate(span: Column) -> Column:
        return (
            (span.kind == col("kind"))
            & (span.start <= col("start"))
            & (col("end") <= span.end)
        )

    labelled = materialize(
        examples.select("text", "spans", xxhash64("text").alias("lot"))
        .orderBy("lot")
        .limit(max_examples)
        .select("lot", "spans", inline_outer(candidates(col("text"))))
        .withColumn(
            "label",
            coalesce(exists("spans", contains_candidate), lit(False)).cast("double"),
        )
        .drop("spans")
    ).filter("kind IS NOT NULL")
    training = labelled.filter("lot % 4 != 0")
    held_out = labelled.filter("lot % 4 = 0")
    if training.isEmpty():
        raise BetaloomError("The examples hold nothing that looks like personal data")

    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        checkpointInterval=-1,
    )
    gbt_model = classifier.setSeed(0).fit(
        training.select(array_to_vector(col("features")).alias("features"), "label")
    )
    # MLlib's margin is half of the log-odds.
    log_odds_sql = " + ".join(
        f"{2 * weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    spans = held_out.select("kind", "label", struct("features").alias("span"))
    scored = spans.select("kind", "label", expr(log_odds_sql).alias("log_odds"))
    return SpanModel(log_odds_sql, calibrate_thresholds(scored, min_precision))
