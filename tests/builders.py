"""Test data builders. All people, labels and deliberately corrupted values here are synthetic."""

import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from canvass.functions.features import LOG_TRANSFORMED_FEATURES, SEGMENT_FEATURES
from canvass.schema import (
    DECISION_TYPES,
    REQUEST_TYPES,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_TYPES,
    SPEND_COLUMNS,
)

HEADER = "\t".join(SNAPSHOT_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TABLE_TYPES = {
    "campaign_customers": SNAPSHOT_TYPES,
    "scoring_requests": REQUEST_TYPES,
    "contact_log": DECISION_TYPES,
}


def make_arrow_table(table_name, rows):
    column_types = _TABLE_TYPES.get(table_name)
    return pa.Table.from_pylist(
        rows,
        column_types
        and pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in column_types.items()}),
    )


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def snapshot(spark, rows):
    return spark.createDataFrame(make_arrow_table("campaign_customers", rows))


def customer(customer_id, **overrides):
    """Build a valid, eligible customer record with optional field overrides."""
    record = dict.fromkeys(SNAPSHOT_COLUMNS, 0)
    record.update(
        customer_id=customer_id,
        year_birth=1970,
        education="Master",
        marital_status="Married",
    )
    record.update(
        income=50_000.0,
        dt_customer="07-03-2013",
        recency=30,
        mnt_wines=300,
        mnt_meat_products=100,
    )
    record.update(
        num_web_purchases=2,
        num_store_purchases=6,
        num_web_visits_month=4,
        z_cost_contact=3,
        z_revenue=11,
    )
    return record | overrides


def make_population(size, seed=1):
    """Generate customers in three spend tiers; recent purchases, longer tenure and prior acceptance raise response rates."""
    rng = np.random.default_rng(seed)
    rows = []
    for customer_id in range(1, size + 1):
        spend_tier, recency, accepted_before = (
            int(rng.integers(3)),
            int(rng.integers(100)),
            int(rng.random() < 0.2),
        )
        signup_year = int(rng.integers(2012, 2014))
        log_odds = (
            0.5
            - recency / 18
            + 2.5 * accepted_before
            + (2013 - signup_year)
            + spend_tier / 3
        )
        rows.append(
            customer(
                customer_id,
                year_birth=int(rng.integers(1940, 1997)),
                education=str(
                    rng.choice(["Basic", "2n Cycle", "Graduation", "Master", "PhD"])
                ),
                marital_status=str(
                    rng.choice(["Married", "Together", "Single", "Widow"])
                ),
                income=(
                    None
                    if rng.random() < 0.05
                    else round(25_000 * (spend_tier + 1) * rng.lognormal(0, 0.2))
                ),
                kidhome=int(rng.random() < 0.7 - 0.3 * spend_tier),
                teenhome=int(rng.random() < 0.3),
                dt_customer=f"{rng.integers(1, 29)}-{rng.integers(1, 13)}-{signup_year}",
                recency=recency,
                **{
                    name: int(8 * 4**spend_tier * rng.lognormal(0, 0.6))
                    for name in SPEND_COLUMNS
                },
                num_deals_purchases=int(rng.poisson(2)),
                num_web_purchases=int(rng.poisson(2 + spend_tier)),
                num_catalog_purchases=int(rng.poisson(0.3 + 2 * spend_tier)),
                num_store_purchases=int(rng.poisson(2 + 3 * spend_tier)),
                num_web_visits_month=int(rng.poisson(7 - 2 * spend_tier)),
                accepted_cmp1=accepted_before,
                response=int(rng.logistic() < log_odds - 1),
            )
        )
    return rows


def make_edge_case_customers(first_id=5_000):
    """Build records at and beyond every rule's boundary, including near and exact duplicates."""
    cases = [
        *({"year_birth": year} for year in (1919, 1920, 1996, 1997, None, -(2**31))),
        *(
            {"income": income}
            for income in (None, math.nan, 0.0, -5.0, 599_999.99, 600_000.0)
        ),
        *(
            {"dt_customer": text}
            for text in (
                "7-3-2013",
                "30-06-2014",
                "1-7-2014",
                "29-02-2013",
                "29-2-2012",
                None,
            )
        ),
        *(
            {"dt_customer": text}
            for text in (
                "",
                " 7-3-2013",
                "7-3-2013\n",
                "2013-03-07",
                "7-3-13",
                "٧-3-2013",
            )
        ),
        *(
            {"marital_status": label}
            for label in (
                "Alone",
                "Single",
                "YOLO",
                "Absurd",
                "Unknown",
                "married",
                None,
            )
        ),
        *(
            {"education": label}
            for label in ("phd", "PhD ", "", "Unknown", "é" * 1600, None)
        ),
        {"kidhome": None, "teenhome": 1},
        {"kidhome": 1, "teenhome": None},
        {"kidhome": -1},
        {"num_web_visits_month": -1},
        {"mnt_wines": -900},
        {"mnt_wines": None, "mnt_meat_products": 0},
        {"num_web_purchases": 0, "num_store_purchases": 0},
        dict.fromkeys(SPEND_COLUMNS),
        dict.fromkeys(
            set(SNAPSHOT_COLUMNS) - {"customer_id", "year_birth", "response"}
        ),
        {"z_revenue": None},
        {"response": 1},
    ]
    rows = [customer(first_id + i, **overrides) for i, overrides in enumerate(cases)]
    return [*rows, customer(-7, recency=77), *rows[6:10]]


def line(record, **fields):
    """Serialize a record as a tab-separated line, overriding the given fields with raw text."""
    values = record | fields
    return "\t".join(
        "" if values[name] is None else str(values[name]) for name in SNAPSHOT_COLUMNS
    )


def make_malformed_files():
    """Return input lines keyed by file name, covering each kind of malformed input."""
    valid_record = customer(1)
    raw_integers = [
        "+5",
        " 5",
        "5.0",
        "1e3",
        "NaN",
        "-",
        "٥",
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 30 + "7",
    ]
    raw_incomes = ["12.", ".5", "1e5", "Infinity", "9" * 400, "-0", "-3.25"]
    return {
        "z late+1 é.csv": [
            HEADER,
            *(line(valid_record, recency=text) for text in raw_integers),
            *(line(customer(2), income=text) for text in raw_incomes),
            *(
                line(valid_record, customer_id=text)
                for text in ("", str(2**63 - 1), str(2**63))
            ),
            line(customer(3), education='"Master', dt_customer="", response=""),
            *(
                "",
                "\t" * 28,
                line(valid_record) + "\t",
                "1\t2",
                HEADER,
                line(valid_record),
                line(valid_record),
            ),
        ],
        "comma.csv": [HEADER.replace("\t", ","), line(valid_record)],
        "header only.csv": [HEADER],
    }


def to_numbered_lines(files):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_request(
    request_id, customer_id, requested_at=datetime(2014, 7, 1), **overrides
):
    return customer(customer_id, **overrides) | {
        "request_id": request_id,
        "requested_at": requested_at,
    }


def make_decision(
    decision_id,
    campaign_id,
    customer_id,
    score,
    contacted,
    response,
    decided_at=datetime(2014, 1, 5, 23, 59),
):
    return dict(
        zip(
            DECISION_TYPES,
            (
                decision_id,
                campaign_id,
                customer_id,
                decided_at,
                score,
                contacted,
                response,
            ),
        )
    )


def copy_with_edge_cases(source_dir, folder):
    """Copy the tables in ``source_dir`` to ``folder``, appending edge-case rows."""
    launch_date = date(2014, 3, 1)
    boundaries = [
        datetime(2012, 2, 29, 23, 59),
        datetime(2012, 3, 1),
        datetime(2014, 1, 29, 23),
        datetime(2014, 1, 30),
    ]
    boundaries += [
        datetime(2014, 2, 28, 23, 59),
        datetime(2014, 3, 1),
        datetime(2014, 5, 31),
        datetime(2014, 6, 30),
    ]
    events = [
        ("purchase", "web", "wines", 10, True),
        ("visit", "web", "wines", 10, True),
        ("complaint", *[None] * 4),
    ]
    activities = [
        (5001, ts, ts.date(), *event) for ts in boundaries for event in events
    ]
    activities += [
        (5002, boundaries[0], launch_date, "purchase", None, None, None, None),
        (None, boundaries[3], launch_date, *events[0]),
    ]
    activities += [
        (5002, boundaries[2], date(2014, 4, 1), *events[1]),
        (5007, boundaries[5], date(2014, 1, 1), *events[0]),
    ]
    scores = [0.0, 1.0, 0.5, 0.5, math.nan, None, 1.5, -0.1, math.inf, 0.3]
    fold_scores = [
        (5000 + n, 1, "silent", "policy_validation", n % 2, 0, 0, score)
        for n, score in enumerate(scores)
    ]
    fold_scores += [
        (5000 + n, 2, "eager", "policy_validation", 1, 0, 1, score)
        for n, score in enumerate(scores)
    ]
    for fold, model in ((1, "silent"), (2, "eager"), (3, "eager")):
        fold_scores += [
            (5012 + n, fold, model, "outer_test", n % 2, 0, n % 2, score)
            for n, score in enumerate(scores)
        ]
    extra_rows = {
        "campaign_customers": make_edge_case_customers()
        + [customer(9, kidhome=2**31 - 1, teenhome=2**31 - 1)],
        "scoring_requests": [
            row
            | {
                "request_id": row["customer_id"],
                "requested_at": datetime(2014, 12, 31, 23, 59),
            }
            for row in make_edge_case_customers()
        ]
        + [
            make_request(1, None),
            make_request(2, 1, datetime(2015, 2, 1), income=None),
        ],
        "snapshot_lines": to_numbered_lines(make_malformed_files())
        + [("no first line.csv", 2, HEADER)],
        "fold_scores": fold_scores,
        "tuning_scores": [
            (n, "one class", 0, 1 + n % 3, 0, score) for n, score in enumerate(scores)
        ],
        "contact_log": [
            make_decision(n, 1, 5000 + n, score, n % 3, n % 2)
            for n, score in enumerate(scores)
        ]
        + [make_decision(20 + n, 2 + n, 5001, 0.4, 0, 1) for n in range(4)],
        "customer_activity": [(n, *activity) for n, activity in enumerate(activities)]
        * 2,
        "campaigns": [
            (1, None, launch_date, None),
            (2, "ends before it starts", launch_date, date(2014, 2, 28)),
        ]
        + [(3, "ends on the launch day", date(2014, 2, 1), launch_date)],
        "data_dictionary": [],
        "saved_bundles": [],
        "saved_segmenters": [],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(table.column_names, row))
            for row in rows
        ]
        extra_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def bundles():
    """Build linear, boosted-tree and kernel model bundles over the same five features; no tree splits on ``age``."""
    feature_stats = {
        "income": (5e4, 2e4),
        "recency": (50, 30),
        "num_web_visits_month": (5, 2),
        "web_share": (0.3, 0.2),
    }
    feature_stats["age"] = (45, 15)
    terms = [
        {
            "feature": name,
            "fill": 1.0 * mean,
            "cap": 9e4 if name == "income" else None,
            "mean": 1.0 * mean,
        }
        | {"spread": 1.0 * std, "weight": weight}
        for (name, (mean, std)), weight in zip(
            feature_stats.items(), (0.4, -1.2, 0.3, 0.5, 0.0)
        )
    ]
    node_fields = (
        "tree",
        "node",
        "feature",
        "cut",
        "left_node",
        "right_node",
        "leaf",
        "cover",
    )
    splits = [
        (0, 0, "recency", 0.0, 1, 2),
        (0, 1, "income", 0.5, 3, 4),
        (0, 3, "recency", -1.0, 5, 6),
    ]
    splits += [
        (1, 0, "web_share", 0.2, 2, 1),
        (1, 2, "num_web_visits_month", 0.0, 3, 4),
    ]
    leaves = [(0, 2, -0.8, 40), (0, 4, 0.9, 15), (0, 5, 0.7, 20), (0, 6, 0.1, 25)]
    leaves += [(1, 1, 0.4, 30), (1, 3, -0.3, 45), (1, 4, 0.2, 25), (2, 0, 0.05, 100)]
    nodes = [
        (*split, None, float(cover))
        for split, cover in zip(splits, (100, 60, 45, 100, 70))
    ]
    nodes += [
        (tree, node, None, None, None, None, leaf, float(cover))
        for tree, node, leaf, cover in leaves
    ]
    rng = np.random.default_rng(3)
    support_vectors = [
        {"weight": 2 * rng.normal(), "coords": rng.normal(size=5).tolist()}
        for _ in range(7)
    ]
    base_bundle = {
        "intercept": -0.4,
        "terms": terms,
        "nodes": [],
        "gamma": None,
        "anchors": [],
        "thresholds": [
            {"group_name": "Children at home", "threshold": 0.4},
            {"group_name": "No children at home", "threshold": 0.5},
        ],
        "income_edges": [3e4, 5e4, 7e4],
    }
    return [
        base_bundle | {"bundle_name": "linear"},
        base_bundle
        | {
            "bundle_name": "boosted",
            "nodes": [dict(zip(node_fields, node)) for node in nodes],
        },
        base_bundle
        | {"bundle_name": "kernel", "gamma": 0.2, "anchors": support_vectors},
    ]


def segmenters():
    """Build two segmenters; the second has non-contiguous segment IDs and a centroid with no assigned customers."""
    means = [10.7, 45, 50, 6.2, 5.4, 2.3, 0.7, 1.0, 1.7, 0.17, 0.17, 0.33, 0.18]
    stds = [0.5, 16, 29, 0.4, 1.2, 0.6, 0.7, 0.5, 0.5, 0.1, 0.1, 0.2, 0.15]
    terms = [
        {
            "feature": name,
            "fill": 1.0,
            "take_log": name in LOG_TRANSFORMED_FEATURES,
            "mean": 1.0 * mean,
            "spread": 1.0 * std,
        }
        for name, mean, std in zip(SEGMENT_FEATURES, means, stds)
    ][::-1]

    def make_centroids(coord_by_segment):
        return [
            {"segment": segment, "coords": [coord] * len(terms)}
            for segment, coord in coord_by_segment.items()
        ]

    return [
        {
            "segmenter_name": "autumn_three",
            "terms": terms,
            "centres": make_centroids({0: -0.3, 1: 0.0, 2: 0.3}),
        },
        {
            "segmenter_name": "gappy",
            "terms": terms,
            "centres": make_centroids({9: -0.2, 4: 0.2, 7: 50.0}),
        },
    ]
