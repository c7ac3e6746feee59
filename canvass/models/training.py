"""Training sets for a study, and requests to fit models on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, get, lit

from canvass.functions.numeric import hash_bucket
from canvass.models.bundle import ModelBundle
from canvass.models.predictors import Predictor
from canvass.models.preprocessing import (
    Preprocessing,
    TrainingSetKey,
    fit_preprocessing,
)
from canvass.models.terms import apply_terms
from canvass.operators.blocks import (
    BLOCK_ROWS,
    RowBlocks,
    pack_doubles,
    unpack_doubles,
    to_matrix,
    choose_task_count,
)
from canvass.operators.features import model_features
from canvass.operators.sampling import sample_rows_per_key
from canvass.schema import DEFAULT_SEED, SNAPSHOT_DATE
from canvass.sources.scratch import materialize
from canvass.sources.tables import create_local_df


def build_training_rows(
    customers: DataFrame,
    fold: Column,
    scope: Column | int = 0,
    reference_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Convert cleaned, labelled customers to the input schema of ``TrainingSets``."""
    keyed_df = customers.withColumns(
        {"scope": lit(scope), "fold": fold, "row_id": col("customer_id")}
    )
    return model_features(
        keyed_df, ["scope", "fold", "row_id", "response"], day=reference_date
    )


@dataclass(frozen=True, eq=False)
class FitRequest:
    """Specification of one model to fit: its family, hyperparameters, training set and input features."""

    family: str
    params: Mapping[str, Any]
    key: TrainingSetKey
    features: Sequence[str]
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class TrainingSets:
    """Materialized ``scope``, ``fold``, ``row_id``, ``response`` and feature columns, with each set's preprocessing."""

    rows: DataFrame
    features: tuple[str, ...]
    preprocessing: dict[TrainingSetKey, Preprocessing]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Iterable[str],
        holdout_folds: Sequence[int],
        num_bins: int = 2,
    ) -> TrainingSets:
        """Materialize ``df`` and fit preprocessing for each combination of scope and holdout fold."""
        df, features = materialize(df), tuple(features)
        return cls(
            df, features, fit_preprocessing(df, features, holdout_folds, num_bins)
        )

    def __getitem__(self, key: TrainingSetKey) -> Preprocessing:
        if key not in self.preprocessing:
            raise ValueError(
                f"Scope {key[0]} has no training rows outside fold {key[1]}"
            )
        return self.preprocessing[key]

    def places(self, request: FitRequest) -> list[int]:
        """Return the indices of the request's features in ``self.features``."""
        return [self.features.index(name) for name in request.features]

    def bundle(
        self, request: FitRequest, model: Predictor, log_odds: bool = True
    ) -> ModelBundle:
        """Bundle a fitted model with the preprocessing it was trained with."""
        return ModelBundle(
            request.family,
            self[request.key].terms(request.features),
            model,
            log_odds=log_odds,
        )

    def blocks(
        self,
        keys: Iterable[TrainingSetKey],
        convert: Callable[[SimpleNamespace], Any] = lambda b: b,
        block_rows: int = BLOCK_ROWS,
    ) -> RowBlocks:
        """Return the training sets' rows as blocks with ``key``, ``ids``, labels ``y`` and all model inputs ``z``.

        Each set maps to a contiguous range of partitions. A task therefore holds rows from few sets and
        returns aggregates for few models, while a large set still spans as many tasks as it needs.
        """
        keys, features = sorted(set(keys)), self.features
        terms = [self[key].terms(features) for key in keys]
        num_partitions = choose_task_count(
            self.rows.sparkSession, sum(self[key].rows for key in keys)
        )
        partition_id = floor(
            (
                col("member").cast("bigint") * num_partitions
                + hash_bucket(num_partitions, 0, "row_id")
            )
            / len(keys)
        )

        def to_blocks(batch: pa.RecordBatch) -> Iterator[Any]:
            for set_index, set_batch in split_batch_by_training_set(batch):
                z = apply_terms(terms[set_index], unpack_doubles(set_batch["doubles"]))
                ids = set_batch["row_id"].to_numpy()
                y = set_batch["response"].to_numpy()
                yield convert(SimpleNamespace(key=keys[set_index], ids=ids, y=y, z=z))

        partitioned_df = self.members(keys).repartitionById(
            num_partitions, partition_id.cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("member", "row_id")
        return RowBlocks(
            sorted_df.select("member", "row_id", "response", pack_doubles(features)),
            to_blocks,
            block_rows,
        )

    def shared_blocks(
        self, keys: Iterable[TrainingSetKey]
    ) -> tuple[RowBlocks, Callable]:
        """Return blocks that store each row once across overlapping training sets, and a reader function.

        Given a block, the reader yields ``key``, ``y`` and ``z`` for every training set its rows belong to.
        """
        terms = {key: self[key].terms(self.features) for key in sorted(set(keys))}
        features = self.features
        if len({scope for scope, _ in terms}) == len(terms):
            return self.blocks(terms), lambda block: [block]

        def to_blocks(batch: pa.RecordBatch) -> Iterator[SimpleNamespace]:
            fold_keys = np.array([batch[name].to_numpy() for name in ("scope", "fold")])
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(fold_keys).any(axis=0)) + 1, len(batch)]
            ):
                fold_batch, (scope, fold) = (
                    batch[start:end],
                    fold_keys[:, start].tolist(),
                )
                raw = unpack_doubles(fold_batch["doubles"])
                yield SimpleNamespace(
                    scope=scope, fold=fold, y=fold_batch["response"].to_numpy(), raw=raw
                )

        def iter_training_sets(block: SimpleNamespace) -> Iterator[SimpleNamespace]:
            for (scope, holdout_fold), set_terms in terms.items():
                if scope == block.scope and holdout_fold != block.fold:
                    yield SimpleNamespace(
                        key=(scope, holdout_fold),
                        y=block.y,
                        z=apply_terms(set_terms, block.raw),
                    )

        rows_by_scope = {key[0]: self[key].rows for key in terms}
        df = self.rows.filter(
            col("scope").isin(list(rows_by_scope)) & col("fold").isNotNull()
        )
        partitioned_df = df.repartition(
            choose_task_count(df.sparkSession, sum(rows_by_scope.values())), "row_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("scope", "fold", "row_id")
        return (
            RowBlocks(
                sorted_df.select("scope", "fold", "response", pack_doubles(features)),
                to_blocks,
            ),
            iter_training_sets,
        )

    def sample_inputs(
        self, seeds: Mapping[TrainingSetKey, int], sample_size: int
    ) -> dict[TrainingSetKey, np.ndarray]:
        """Sample up to ``sample_size`` rows from each training set in ``seeds`` and return their model inputs."""
        keys = sorted(seeds)
        seed = get(lit([seeds[key] for key in keys]), "member")
        sample = (
            sample_rows_per_key(
                self.members(keys), ["member"], sample_size, "row_id", seed
            )
            .toArrow()
            .sort_by("draw_no")
        )
        set_indices = sample["member"].to_numpy()
        values = to_matrix([sample[name] for name in self.features])
        return {
            key: apply_terms(
                self[key].terms(self.features), values[:, set_indices == set_index]
            )
            for set_index, key in enumerate(keys)
        }

    def members(
        self, keys: Sequence[TrainingSetKey], holdout: bool = False
    ) -> DataFrame:
        """Return the training rows of each set in ``keys``, or its holdout rows if ``holdout`` is true.

        A row appears once per matching set. The ``member`` column is the set's index in ``keys``.
        """
        indexed_keys = [(set_index, *key) for set_index, key in enumerate(keys)]
        sets_df = create_local_df(
            self.rows.sparkSession, indexed_keys, "member int, scope int, left_out int"
        )
        joined_df = self.rows.join(broadcast(sets_df), "scope").filter(
            "fold = left_out" if holdout else "fold != left_out"
        )
        return joined_df.selectExpr("member", "row_id", "response", *self.features)


def split_batch_by_training_set(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a batch of ``TrainingSets.members`` rows into (set index, batch) pairs."""
    set_indices = batch["member"].to_numpy()
    for set_index in np.unique(set_indices).tolist():
        yield set_index, batch.filter(set_indices == set_index)
