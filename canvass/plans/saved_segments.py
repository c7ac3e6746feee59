"""Jobs that apply, evaluate and refresh saved segmenters on current customer data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from canvass.functions.features import SEGMENT_FEATURES
from canvass.plans.inputs import read_segment_features
from canvass.schema import PROFILE_COLUMNS, require_columns
from canvass.segments.kmeans import customer_blocks, move_centres, nearest_centres
from canvass.segments.matrix import SegmentMatrix
from canvass.segments.profiles import describe_segments, standardised_means
from canvass.segments.quality import (
    adjusted_rand,
    all_pairs,
    overlaps,
    quality_indices,
    silhouettes,
)
from canvass.segments.segmenter import (
    ASSIGNED,
    Segmenter,
    assign,
    assign_records,
    label,
    load_segmenters,
    memberships,
)
from canvass.sources.releases import JobOutput
from canvass.sources.scratch import materialize
from canvass.sources.tables import read_table, create_local_df

REFRESH_ITERATIONS = 20
NO_SEGMENT = -1


def segment_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's segment and distance to its centroid under each saved segmenter."""
    assignments = assign(
        read_segment_features(spark, data_dir), _read_segmenters(spark, data_dir)
    )
    with JobOutput(spark, output_dir).publish() as release:
        return release.write_table("assignments", assignments.drop("z"))


def segment_new_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the status, segment and distance of each distinct unlabelled request under each saved segmenter."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return publish_segments(
        requests, _read_segmenters(spark, data_dir), JobOutput(spark, output_dir)
    )


def publish_segments(
    requests: DataFrame, segmenters: Sequence[Segmenter], output: JobOutput
) -> DataFrame:
    """Publish the ``assignments`` table and a ``quarantine`` table of unassigned requests."""
    id_columns = ["request_id", "customer_id"]
    require_columns(requests, [*id_columns, *PROFILE_COLUMNS])
    results = assign_records(
        requests.select(*id_columns, *PROFILE_COLUMNS).distinct(),
        segmenters,
        id_columns,
    )
    columns = (
        "request_id",
        "segmenter_name",
        "customer_id",
        "status",
        "segment",
        "distance",
    )
    with output.publish(
        segmenters=[segmenter.name for segmenter in segmenters]
    ) as release:
        assignments = release.write_table("assignments", results.select(*columns))
        rejected_df = assignments.filter(col("status") != ASSIGNED).withColumnRenamed(
            "status", "reason"
        )
        release.write_table("quarantine", rejected_df.drop("segment", "distance"))
    return assignments


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between the snapshot and each customer's latest valid request.

    A customer present in only one of the two sources gets segment -1 for the other.
    """
    segmenters = _read_segmenters(spark, data_dir)
    version_columns = ["requested_at", "request_id"]
    requests = read_table(spark, data_dir, "scoring_requests").filter(
        "customer_id IS NOT NULL"
    )
    snapshot_segments = assign(
        read_segment_features(spark, data_dir), segmenters
    ).withColumnRenamed("segment", "from_segment")
    request_segments = assign_records(
        requests, segmenters, ["customer_id", *version_columns]
    ).filter(col("status") == ASSIGNED)
    customers_with_request = when(col("to_segment") != NO_SEGMENT, col("customers"))
    return (
        snapshot_segments.unionByName(request_segments, allowMissingColumns=True)
        .groupBy("segmenter_name", "customer_id")
        .agg(
            F.max("from_segment").alias("from_segment"),
            max_by("segment", struct(version_columns)).alias("to_segment"),
        )
        .fillna(NO_SEGMENT, ["from_segment", "to_segment"])
        .groupBy("segmenter_name", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn(
            "share",
            customers_with_request
            / F.sum(customers_with_request).over(
                Window.partitionBy("segmenter_name", "from_segment")
            ),
        )
    )


def segment_centre_refresh(
    spark: SparkSession, data_dir: str, max_iterations: int = REFRESH_ITERATIONS
) -> DataFrame:
    """Refit the saved centroids on current customers with warm-started k-means, preserving segment IDs."""
    segmenters = _read_segmenters(spark, data_dir)
    features = materialize(read_segment_features(spark, data_dir))
    initial_centres = {
        idx: np.array(list(segmenter.centres.values()))
        for idx, segmenter in enumerate(segmenters)
    }
    with customer_blocks(
        features, features.count(), [segmenter.terms for segmenter in segmenters]
    ) as blocks:
        fits = move_centres(
            blocks,
            initial_centres,
            max_iterations,
            converged=0.0,
            scaling={idx: idx for idx in initial_centres},
        )
    rows = [
        (segmenter.name, segment, term.feature, coordinate, size)
        for idx, segmenter in enumerate(segmenters)
        for segment, centre, size in zip(
            segmenter.centres, fits[idx].centres, fits[idx].sizes
        )
        for term, coordinate in zip(segmenter.terms, centre)
    ]
    schema = "segmenter_name string, segment int, feature string, centre double, customers bigint"
    return create_local_df(spark, rows, schema)


def segment_feature_sensitivity(
    spark: SparkSession, data_dir: str, max_iterations: int = REFRESH_ITERATIONS
) -> DataFrame:
    """Count the customers that change segment when a saved segmenter is refitted with each feature left out.

    All refits share the same passes over the data, and one additional pass compares the results.
    """
    segmenters = _read_segmenters(spark, data_dir)
    features = materialize(read_segment_features(spark, data_dir))
    initial_centres = {
        (idx, dropped_idx): np.array(list(segmenter.centres.values()))
        for idx, segmenter in enumerate(segmenters)
        for dropped_idx in range(-1, len(segmenter.terms))
    }
    scaling, dropped_features = (
        {key: key[position] for key in initial_centres} for position in (0, 1)
    )
    with customer_blocks(
        features, features.count(), [segmenter.terms for segmenter in segmenters]
    ) as blocks:
        fits = move_centres(
            blocks, initial_centres, max_iterations, 0.0, scaling, dropped_features
        )
        stacked_centres = [
            np.array([fits[key].centres for key in initial_centres if key[0] == idx])
            for idx in range(len(segmenters))
        ]

        def compute_contingency_tables(block: SimpleNamespace) -> Iterator[tuple]:
            for idx, centres in enumerate(stacked_centres):
                k, (baseline, *ablations) = centres.shape[1], nearest_centres(
                    centres, block.scaled[idx]
                ).astype(int)
                for dropped_idx, ablation in enumerate(ablations):
                    yield (idx, dropped_idx), np.bincount(
                        baseline * k + ablation, minlength=k * k
                    ).reshape(k, k)

        contingency_tables = blocks.total(compute_contingency_tables)
    rows = []
    for idx, segmenter in enumerate(segmenters):
        for dropped_idx, term in enumerate(segmenter.terms):
            table = contingency_tables.get((idx, dropped_idx), np.zeros((1, 1), int))
            rows.append(
                (
                    segmenter.name,
                    term.feature,
                    table.sum(),
                    table.sum() - table.trace(),
                    adjusted_rand(table),
                )
            )
    schema = "segmenter_name string, dropped_feature string, n bigint, moved bigint, adjusted_rand double"
    return create_local_df(spark, rows, schema)


def segment_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia, two separation indices and the minimum and maximum segment sizes per saved segmenter."""
    return quality_indices(
        assign(
            materialize(read_segment_features(spark, data_dir)),
            _read_segmenters(spark, data_dir),
        )
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved segmenter's mean silhouette score and flag the best one."""
    scores = silhouettes(
        assign(
            materialize(read_segment_features(spark, data_dir)),
            _read_segmenters(spark, data_dir),
        )
    )
    rank = row_number().over(Window.orderBy(desc("silhouette"), "k", "segmenter_name"))
    return scores.withColumn("is_best", (rank == 1) & col("silhouette").isNotNull())


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for every pair of saved segmenters."""
    segmenters = _read_segmenters(spark, data_dir)
    names = lit([segmenter.name for segmenter in segmenters])
    contingency_df = overlaps(
        label(read_segment_features(spark, data_dir), segmenters),
        all_pairs(range(len(segmenters))),
    )
    name_columns = (get(names, side).alias(f"segmenter_{side}") for side in "ab")
    return contingency_df.select(*name_columns, "n", "adjusted_rand").distinct()


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each saved segment in unscaled units, with its response rate computed after segmentation."""
    segmenters = _read_segmenters(spark, data_dir)
    labelled_df = label(
        read_segment_features(spark, data_dir, ["response"]),
        segmenters,
        ["response", *SEGMENT_FEATURES],
    )
    return describe_segments(
        memberships(
            materialize(labelled_df), [segmenter.name for segmenter in segmenters]
        )
    )


def segment_z_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved segment's feature means, standardised on current customers so all share one scale."""
    matrix = SegmentMatrix.learn(read_segment_features(spark, data_dir))
    return standardised_means(
        assign(
            matrix.features, _read_segmenters(spark, data_dir), list(SEGMENT_FEATURES)
        ),
        matrix,
    )


def _read_segmenters(spark: SparkSession, data_dir: str) -> list[Segmenter]:
    return load_segmenters(read_table(spark, data_dir, "saved_segmenters"))
