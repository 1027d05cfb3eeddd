"""NBSVM text classifier: a linear SVM over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed token n-grams. The binary features are scaled by their
log-count ratio between the two classes, and a linear hinge-loss model is fitted by dual coordinate
descent (Hsieh and others, 2008). In each round, tasks optimise their shard of the examples starting
from shared weights, until the duality gap shows convergence (Ma and others, 2015).
"""

import logging
import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.llm.frames import stage, workspace
from hourahead.llm.words import (
    SLICE_ROWS,
    distinct,
    hash_ngrams,
    apply_arrow_udf,
    utf8_bytes,
    hash_words,
)
from hourahead.session import broadcast_if_small

log = logging.getLogger(__name__)

# A token is a run of letters, digits and non-ASCII characters, or a run of punctuation.
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")

# Default number of training labels. Small enough to broadcast, which avoids shuffling the texts.
LABEL_SAMPLE_SIZE = 400_000

_EXAMPLE_KEY = ["text_hash", "is_positive"]
_DESCENT_SCHEMA = """moves array<struct<text_hash long, is_positive boolean, move double>>,
              push array<struct<place long, value double>>, gain double, push_square double"""


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature extraction and training parameters.

    ``shard_indicators`` is the average number of non-zero features a task holds during training.
    ``cost`` is the SVM's C, which trades hinge loss against L2 regularisation. Training stops once
    the relative duality gap is at most ``max_gap``, or with a warning after ``max_rounds``. In each
    round, a shard runs up to ``max_epochs`` epochs, until no margin changes by ``tolerance``.
    """

    max_gram: int = 2
    echo_gram: int = 12
    hash_bits: int = 18
    smoothing: float = 1.0
    cost: float = 1.0
    max_epochs: int = 30
    tolerance: float = 0.02
    max_gap: float = 0.01
    max_rounds: int = 200
    shard_indicators: int = 4_000_000
    seed: int = 0

    def indicators(self, text: bytes) -> np.ndarray:
        """Return the full text's feature indices. Case is preserved, as all caps is a useful signal.

        A set of token n-grams can't capture repetition, so n-grams over flags marking whether each
        token equals the previous one are also included.
        """
        tokens = hash_words(TOKEN.findall(text))
        repeat_ngrams = hash_ngrams(
            (tokens[1:] == tokens[:-1]).astype(np.uint64), self.echo_gram
        )
        token_ngrams = (hash_ngrams(tokens, n) for n in range(1, self.max_gram + 1))
        ngrams = np.concatenate([*token_ngrams, repeat_ngrams])
        return distinct((ngrams >> (64 - self.hash_bits)).astype(np.int32))


@dataclass(frozen=True)
class Classifier:
    """A log-count ratio and a weight per feature: 4 MB by default, for any training set size."""

    recipe: ClassifierConfig
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as a new single-row Parquet table."""
        spark.createDataFrame(pa.Table.from_pylist([asdict(self)])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        config, ratios, weights, bias = spark.read.parquet(path).first()
        return cls(
            ClassifierConfig(**config.asDict()),
            np.array(ratios),
            np.array(weights),
            bias,
        )


def with_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_size: int | None = LABEL_SAMPLE_SIZE,
) -> DataFrame:
    """Join documents to their 0/1 labels on doc_id, and return ``text`` and ``label``.

    If there are more than ``sample_size`` labels, about that many are sampled by doc_id hash, so
    the sample is the same on any cluster. Pass None to use all labels, at the cost of shuffling the
    texts if the labels are too large to broadcast.

    Duplicate labels count once, a document with both labels is an example of each class, and null
    ids never match.
    """
    valid = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).alias("label")
    )
    selected = stage(valid.dropna().distinct())
    if sample_size is not None and (n_labels := selected.count()) > sample_size:
        selected = selected.filter(F.pmod(F.xxhash64("doc_id"), n_labels) < sample_size)
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(selected), "doc_id")
        .drop("doc_id")
    )


def fit_classifier(
    examples: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> Classifier:
    """Fit a classifier on ``text`` and ``label``, ignoring labels other than 0 and 1.

    The log-count ratios are computed over all examples, and the weights minimise one global
    objective regardless of the number of shards. Shards are assigned by hash, so the model depends
    on the examples and the config, but not on the cluster.

    Null text is treated as empty, and duplicate rows count once per occurrence. With no examples
    every text scores 0.5, and with only one class every text is assigned to that class.
    """
    labelled = examples.filter(F.col("label").isin(0, 1)).select(
        (F.col("label") == 1).alias("is_positive"),
        F.xxhash64("text").alias("text_hash"),
        apply_arrow_udf(
            config.indicators, "array<int>", utf8_bytes(F.col("text"))
        ).alias("features"),
    )
    with workspace():
        # Collapse duplicates into one weighted example so that they can't skew a shard.
        grouped = labelled.groupBy("text_hash", "is_positive")
        aggregations = F.first("features").alias("features"), F.count("*").alias(
            "copies"
        )
        deduped = stage(grouped.agg(*aggregations))
        ratios = _log_count_ratios(deduped, config)
        solution = _fit_weights(deduped, ratios, config)
    return Classifier(config, ratios, solution[:-1], float(solution[-1]))


def score_texts(
    docs: DataFrame, classifier: Classifier, output_col: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1 for each full text, replacing ``output_col`` if it exists.

    The score is a logistic function of the margin, so the decision threshold is 0.5. Null or empty
    text has no features and is scored by the bias alone. Rows are scored without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (classifier.ratios, classifier.weights)
    )
    config, bias = classifier.recipe, classifier.bias

    def score(text: bytes) -> float:
        ratios, weights = broadcast_model.value
        features = config.indicators(text)
        margin = weights[features] @ _l2_normalize(ratios[features]) + bias
        return 0.5 + 0.5 * math.tanh(margin)

    return docs.withColumn(
        output_col, apply_arrow_udf(score, "double", utf8_bytes(F.col("text")))
    )


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    costs: np.ndarray,
    duals: np.ndarray,
    weights: np.ndarray,
    config: ClassifierConfig,
    sigma: float = 1.0,
) -> None:
    """Update ``duals`` and ``weights`` w in place to minimise |w|^2 / 2 + cost * max(0, 1 - w.x).

    Each example is a sparse vector x given as (indices, values), negated for the negative class.
    Weight updates are scaled by ``sigma`` to account for concurrent updates from other shards.
    """
    squared_norms = [sigma * values @ values for _, values in examples]
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_epochs):
        max_change = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            residual = 1.0 - weights[indices] @ values
            dual = min(max(duals[i] + residual / squared_norms[i], 0.0), costs[i])
            if step := dual - duals[i]:
                weights[indices] += sigma * step * values
                duals[i] = dual
                max_change = max(max_change, abs(step) * squared_norms[i])
        if max_change < config.tolerance:
            break


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    """Scale to unit L2 norm so that very long texts don't dominate."""
    return values / (math.sqrt(values @ values) or 1.0)


def _log_count_ratios(examples: DataFrame, config: ClassifierConfig) -> np.ndarray:
    n_features = 1 << config.hash_bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_features)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                for features, is_positive, copies in _iter_examples(
                    batch.slice(start, SLICE_ROWS)
                ):
                    counts[features + n_features * is_positive] += copies
        yield from _to_sparse_table(counts).to_batches()

    counts = _sum_sparse_vectors(
        examples.mapInArrow(count_features, "place long, value double"), 2 * n_features
    )
    negative, positive = counts.reshape(2, n_features) + config.smoothing
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum())


def _fit_weights(
    examples: DataFrame, ratios: np.ndarray, config: ClassifierConfig
) -> np.ndarray:
    """Return the weights with the bias last. Duals stay in a DataFrame, one row per example."""
    weights = np.zeros(len(ratios) + 1)
    sigma_ratio = 1.0
    init_exprs = (
        f"{config.cost}D * copies cost",
        "size(features) + 1 size",
        "0D dual",
        "0D margin",
    )
    state = examples.selectExpr(*_EXAMPLE_KEY, *init_exprs)
    # Shrinking: skip examples whose dual is at a bound and would stay there. Nearly all soon are.
    is_active = F.expr("margin < 1 and dual < cost or margin >= 1 and dual > 0")
    metrics = (
        F.expr("cost * greatest(1 - margin, 0)"),
        "dual",
        F.when(is_active, F.col("size")),
    )

    for round_no in range(config.max_rounds):
        loss, dual_sum, n_indicators = (
            total or 0 for total in state.agg(*map(F.sum, metrics)).first()
        )
        objective = loss + weights @ weights / 2
        lower_bound = dual_sum - weights @ weights / 2
        if objective - lower_bound <= config.max_gap * objective or not n_indicators:
            return weights

        n_shards = math.ceil(n_indicators / config.shard_indicators)
        shard = F.pmod(F.xxhash64("text_hash", F.lit(round_no)), n_shards).cast("int")
        active = examples.join(
            broadcast_if_small(state.filter(is_active)), _EXAMPLE_KEY
        )
        sharded = active.withColumn("shard", shard).repartitionById(n_shards, "shard")
        sigma = max(sigma_ratio * n_shards, 1.0)
        updates = stage(_run_shard_descent(sharded, ratios, weights, config, sigma))

        # Sum the shard updates, then line search for the step that maximises the dual objective.
        delta = _sum_sparse_vectors(updates.select(F.inline("push")), len(weights))
        gain, squared_norm_sum = updates.agg(
            F.sum("gain"), F.sum("push_square")
        ).first()
        step_size = (
            min((gain - weights @ delta) / (delta @ delta), 1.0) if delta.any() else 1.0
        )
        weights = weights + step_size * delta
        sigma_ratio = delta @ delta / (n_shards * squared_norm_sum or 1)
        updated = state.drop("margin").join(
            updates.select(F.inline("moves")), _EXAMPLE_KEY, "left"
        )
        updated = updated.withColumn(
            "dual", F.col("dual") + float(step_size) * F.zeroifnull("move")
        )
        state = stage(
            updated.drop("move").join(
                _compute_margins(examples, ratios, weights), _EXAMPLE_KEY
            )
        )
    log.warning("The classifier hasn't converged in %d rounds.", config.max_rounds)
    return weights


def _run_shard_descent(
    sharded: DataFrame,
    ratios: np.ndarray,
    weights: np.ndarray,
    config: ClassifierConfig,
    sigma: float,
) -> DataFrame:
    """Return each shard's dual updates (``moves``), their sum and its weight update (``push``)."""
    broadcast_model = sharded.sparkSession.sparkContext.broadcast((ratios, weights))

    def optimise_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _EXAMPLE_KEY])
        (scales, old_w), old_duals = broadcast_model.value, shard["dual"].to_numpy()
        examples = list(_iter_feature_vectors(shard, scales))
        duals = old_duals.copy()
        w = old_w.copy()
        dual_coordinate_descent(
            examples, shard["cost"].to_numpy(), duals, w, config, sigma
        )
        dual_updates = shard.select(_EXAMPLE_KEY).append_column(
            "move", pa.array(duals - old_duals)
        )
        delta = (w - old_w) / sigma
        arrays = {
            "moves": _to_single_list_array(dual_updates),
            "push": _to_single_list_array(_to_sparse_table(delta)),
        }
        return pa.table(
            {
                **arrays,
                "gain": [np.sum(duals - old_duals)],
                "push_square": [delta @ delta],
            }
        )

    return sharded.groupBy("shard").applyInArrow(optimise_shard, _DESCENT_SCHEMA)


def _compute_margins(
    examples: DataFrame, ratios: np.ndarray, weights: np.ndarray
) -> DataFrame:
    broadcast_model = examples.sparkSession.sparkContext.broadcast((ratios, weights))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales, w = broadcast_model.value
        for batch in batches:
            margins = [
                w[indices] @ values
                for indices, values in _iter_feature_vectors(batch, scales)
            ]
            yield batch.select(_EXAMPLE_KEY).append_column(
                "margin", pa.array(margins, pa.float64())
            )

    return examples.mapInArrow(
        score_batches, "text_hash long, is_positive boolean, margin double"
    )


def _iter_feature_vectors(
    batch: pa.Table | pa.RecordBatch, ratios: np.ndarray
) -> Iterator[tuple]:
    """Yield (indices, values) per example, with the bias last, negated for the negative class."""
    for features, is_positive, _ in _iter_examples(batch):
        values = np.append(_l2_normalize(ratios[features]), 1.0)
        yield np.append(features, len(ratios)), values if is_positive else -values


def _to_single_list_array(table: pa.Table) -> pa.ListArray:
    columns = [column.combine_chunks() for column in table.columns]
    entries = pa.StructArray.from_arrays(columns, table.column_names)
    return pa.ListArray.from_arrays([0, len(table)], entries)


def _iter_examples(
    batch: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, bool, int]]:
    features = (feature_list.values.to_numpy() for feature_list in batch["features"])
    return zip(features, batch["is_positive"].to_pylist(), batch["copies"].to_pylist())


def _to_sparse_table(vector: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(vector)
    return pa.table({"place": indices, "value": vector[indices]})


def _sum_sparse_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task sparse vectors, collecting at most ``size`` rows to the driver."""
    totals = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return vector
