"""Expected severity of toxic text by cumulative-link ordinal regression.

The model learns from a bounded sample of labelled documents. Spark picks the
words and word beginnings that are most linked to the grade; the regression then
shares one weight per feature across all ordered thresholds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from transitlake.llm import text as T

#: Labelled documents to learn from, and features to weigh, at most.
SAMPLE_ROWS = 20_000
N_FEATURES = 4_000
#: A feature must occur in this many labelled documents.
MIN_DOCS = 4
STEM_CHARS = 5
STEPS = 400
PENALTY = 1e-4
_MARKS = ".,;:!?\"'()[]|"


class OrdinalModel(NamedTuple):
    """Grades 0 to ``len(thresholds)``; P(grade <= k) = sigmoid(thresholds[k] - score)."""

    features: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, score: np.ndarray) -> np.ndarray:
        """The expected grade: the sum of the chances to exceed each threshold."""
        return _sigmoid(score[:, None] - self.thresholds[None, :]).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's words and word beginnings: text, feature index, features."""
    words = T.split_words(texts)
    coded = words.word.dictionary_encode()
    bare = pc.utf8_trim(pc.utf8_lower(coded.dictionary), _MARKS)
    stems = pc.replace_substring_regex(pc.utf8_slice_codeunits(bare, 0, STEM_CHARS), "$", "*")
    at = coded.indices.to_numpy().astype(np.int64)
    both = pa.concat_arrays([bare, stems])
    return np.tile(words.doc, 2), np.concatenate([at, at + len(bare)]), both


@F.arrow_udf(ArrayType(StringType()))
def _distinct_features(texts: pa.Array) -> pa.Array:
    def of(part: pa.Array) -> pa.Array:
        doc, at, names = _features(part)
        coded = names.dictionary_encode()
        n = len(coded.dictionary) + 1
        pairs = np.unique(doc * n + coded.indices.to_numpy()[at]) if len(at) else at
        offsets = np.searchsorted(pairs // n, np.arange(len(part) + 1))
        values = coded.dictionary.take(pa.array(pairs % n)).cast(pa.string())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return T.in_slices(texts, of, pa.list_(pa.string()))


def fit_weights(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray,
                n_features: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of highest penalised likelihood, by Adam on all rows."""
    n, top = len(grade), int(grade.max())
    below = np.array([(grade <= k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    theta = np.concatenate([np.zeros(n_features), np.log(below / (1 - below))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, cuts = theta[:n_features], theta[n_features:]
        score = np.bincount(doc, weights[feature], minlength=n)
        at_most = np.concatenate([np.zeros((n, 1)), _sigmoid(cuts[None, :] - score[:, None]),
                                  np.ones((n, 1))], axis=1)
        upper, lower = at_most[rows, grade + 1], at_most[rows, grade]
        chance = np.maximum(upper - lower, 1e-9)
        by_score = upper + lower - 1
        by_cut = (np.bincount(grade, upper * (1 - upper) / chance, minlength=top + 1)[:top]
                  - np.bincount(grade, lower * (1 - lower) / chance, minlength=top + 1)[1:])
        ascent = np.concatenate([
            np.bincount(feature, by_score[doc], minlength=n_features) / n - PENALTY * weights,
            by_cut / n])
        mean = 0.9 * mean + 0.1 * ascent
        square = 0.99 * square + 0.01 * ascent ** 2
        theta = theta + 0.05 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        theta[n_features:] = np.maximum.accumulate(theta[n_features:])
    return theta[:n_features], theta[n_features:]


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str,
                 sample_rows: int = SAMPLE_ROWS, n_features: int = N_FEATURES) -> OrdinalModel:
    """Learn from documents whose id has a grade from 0 up.

    Rows without id or grade don't count, and a repeated id counts once. Without
    two grades there is nothing to learn, and every text gets severity 0.
    """
    graded = (labels.select("doc_id", F.col(grade).cast("int").alias("grade"))
              .where("doc_id IS NOT NULL AND grade >= 0").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(graded), "doc_id")
              .select("doc_id", "grade", _distinct_features("text").alias("features"))
              .dropDuplicates(["doc_id"]).persist())
    try:
        n, total = sample.agg(F.count("*"), F.sum("grade")).first()
        if not total or sample.select("grade").distinct().count() < 2:
            return OrdinalModel([], np.zeros(0), np.zeros(0))
        each = sample.select("grade", F.explode("features").alias("feature"))
        # How far the documents' grades lie from what the feature's frequency gives.
        excess = F.sum("grade") - F.count("*") * (total / n)
        chosen = (each.groupBy("feature").agg(F.count("*").alias("n"), excess.alias("excess"))
                  .where(F.col("n") >= MIN_DOCS)
                  .orderBy(F.desc(F.abs("excess") / F.sqrt("n")), "feature").limit(n_features)
                  .select("feature").toPandas()["feature"].tolist())
        known = F.broadcast(docs.sparkSession.createDataFrame(
            list(enumerate(chosen)), "at int, feature string"))
        rows = (sample.select("doc_id", "grade", F.explode_outer("features").alias("feature"))
                .join(known, "feature", "left").groupBy("doc_id", "grade")
                .agg(F.collect_list("at").alias("at")).orderBy("doc_id").toArrow())
    finally:
        sample.unpersist()
    at = rows["at"].combine_chunks()
    weights, cuts = fit_weights(pc.list_parent_indices(at).to_numpy(), at.flatten().to_numpy(),
                                rows["grade"].to_numpy(), len(chosen))
    return OrdinalModel(chosen, weights, cuts)


def severity(text: Column, model: OrdinalModel) -> Column:
    """Expected grade of a text; a null or empty one has no features."""
    @F.arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        known = pa.array(model.features, pa.large_string())

        def of(part: pa.Array) -> pa.Array:
            doc, at, names = _features(part)
            found = pc.fill_null(pc.index_in(names, known), -1).to_numpy()[at]
            doc, found = doc[found >= 0], found[found >= 0]
            n = len(model.features) + 1
            pairs = np.unique(doc * n + found)
            score = np.bincount(pairs // n, model.weights[pairs % n], minlength=len(part))
            return pa.array(model.severity(score))

        return T.in_slices(texts, of, pa.float64())

    return expected(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document; from 0.5 on, a document counts as toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_severity(docs, labels, "toxic")
    return (docs.select("doc_id", severity(docs["text"], model).alias("severity"))
            .withColumn("toxic", F.col("severity") >= 0.5))
