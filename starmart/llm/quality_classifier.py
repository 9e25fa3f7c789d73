"""Score document quality with a factorisation machine trained on labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from starmart.llm.batches import MEGABYTE, map_batches
from starmart.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRow,
    TrainingConfig,
)
from starmart.llm.quality_features import NUM_FEATURES, extract_features
from starmart.llm.sampling import bounded_sample
from starmart.llm.text import sanitize_text

BATCH_BYTES = 2 * MEGABYTE
MAX_EXAMPLES = 10_000


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the ``metadata`` columns it uses as features in addition to the text."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_examples: int = MAX_EXAMPLES,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on ``labels_df``, which has ``doc_id`` and ``label`` (1 for high-quality text).

        Samples up to ``max_examples`` labelled documents by a hash of their id. Features (about
        2 kB per document) are extracted on the executors, and the model is fitted on the driver.
        Null labels and unmatched ids are ignored. Ids are deduplicated, keeping the lowest label.
        If there are no labels, every score is 0.5.
        """
        valid_labels_df = (
            labels_df.filter(col("label").isNotNull())
            .groupBy("doc_id")
            .agg(F.min(col("label").cast("int")).alias("label"))
            .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        )
        features = map_batches(
            col("inputs"),
            lambda: _extract_arrow_features,
            "struct<indices: array<smallint>, values: array<float>>",
            BATCH_BYTES,
        )
        examples = (
            docs_df.select("doc_id", _build_input_struct(metadata).alias("inputs"))
            .join(broadcast(bounded_sample(valid_labels_df, max_examples)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("inputs").alias("inputs"))
            .select("doc_id", "label", features.alias("features"))
            .toArrow()
        )
        # Sorting the table itself would copy all features twice, into memory that Arrow retains.
        sort_indices = examples["doc_id"].to_numpy().argsort()
        arrow_features = examples["features"]
        rows = [
            (row["indices"].values.to_numpy(), row["values"].values.to_numpy())
            for row in (arrow_features[index] for index in sort_indices)
        ]
        targets = examples["label"].to_numpy()[sort_indices]
        return cls(
            FactorisationMachine.fit(rows, targets, NUM_FEATURES, training),
            tuple(metadata),
        )

    def score(self) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        model = self.machine

        def score_batch(inputs: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(_extract_batch_features(inputs)))

        return map_batches(
            _build_input_struct(self.metadata),
            lambda: score_batch,
            "double",
            BATCH_BYTES,
        )

    def keep_good(self, docs_df: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``."""
        return docs_df.filter(self.score() >= threshold)


def _build_input_struct(metadata: Sequence[Column | str]) -> Column:
    return struct(sanitize_text().cast("binary").alias("text"), *metadata)


def _extract_batch_features(inputs: pa.Array) -> list[SparseRow]:
    return [extract_features(row.pop("text"), row) for row in inputs.to_pylist()]


def _extract_arrow_features(inputs: pa.Array) -> pa.Array:
    indices, values = zip(*_extract_batch_features(inputs))
    columns = [pa.array(indices), pa.array(values).cast(pa.list_(pa.float32()))]
    return pa.StructArray.from_arrays(columns, ["indices", "values"])
