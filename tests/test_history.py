"""Tests for SCD Type 2 dimensions and as-of lookups, on both the fast path and the skewed-key path."""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_sources import generate_edge_case_tables
from tests.support import OPEN_END, at, bag, create_df
from tiffin.operators import history
from tiffin.operators.history import History
from tiffin.plans.integrity import IntegrityError, check_no_overlaps
from tiffin.plans.menus import PRODUCTS, RESTAURANTS, load_products, repair_history
from tiffin.plans.tables import DIM_PRODUCTS, REJECTED_MENUS


@pytest.fixture(params=[512, 6], ids=["short keys", "crowded keys"])
def crowding(request, monkeypatch):
    monkeypatch.setattr(history, "CROWDED_ABOVE", request.param)


def menu(**prices):
    return [
        {"_id": product, "name": "dish", "price": Decimal(price)}
        for product, price in prices.items()
    ]


def build_product_history(docs):
    """Build the expected product history in plain Python by applying menu snapshots in timestamp order."""
    snapshots = {}
    for restaurant, _, ts, entries in sorted(docs, key=lambda doc: doc[2]):
        if entries is not None:
            valid_entries = [
                entry for entry in entries if entry and entry["_id"] is not None
            ]
            snapshots[restaurant, ts.replace(microsecond=0)] = {
                e["_id"]: [e["name"], e["price"]] for e in valid_entries
            }
    versions = []
    for (restaurant, ts), products in snapshots.items():
        for version in versions:
            if version[0] == restaurant and version[5] == OPEN_END:
                if products.get(version[1]) == version[2:4]:
                    del products[version[1]]
                else:
                    version[5] = ts
        versions += [
            [restaurant, product, *attributes, ts, OPEN_END]
            for product, attributes in products.items()
        ]
    return versions


def test_versions_track_price_change_removal_relisting_and_empty_menu(spark):
    day = [None, *[at(f"2024-01-0{n}") for n in range(1, 6)]]
    docs_df = create_df(
        spark,
        "restaurant_docs",
        [
            ("r", "Пельменная", day[1], menu(p1=300, p2=400)),
            ("r", "Пельменная", day[2], menu(p1=300, p2=400)),
            ("r", "Пельменная", day[3], menu(p1=350)),
            ("r", "Dumpling House", day[4], menu(p1=350, p2=400)),
            ("r", "Dumpling House", day[5], []),
        ],
    )
    names_df = RESTAURANTS.versions(docs_df, crowded=False).drop("id", "restaurant_id")
    assert bag(names_df) == bag(
        [("Пельменная", day[1], day[4]), ("Dumpling House", day[4], OPEN_END)]
    )
    prices_df = PRODUCTS.versions(docs_df, crowded=False).drop(
        "id", "restaurant_id", "product_name"
    )
    assert bag(prices_df) == bag(
        [
            ("p1", 300, day[1], day[3]),
            ("p1", 350, day[3], day[5]),
            ("p2", 400, day[1], day[3]),
            ("p2", 400, day[4], day[5]),
        ]
    )


def test_batches_split_mid_second_match_full_load_history_and_keys(
    spark, warehouse, crowding
):
    docs = generate_edge_case_tables(seed=2)["restaurant_docs"]
    for cutoff in ("2024-10-06 02:30:00", "2024-12-10 00:00:00.000001", "2026-01-01"):
        arrived_docs = [doc for doc in docs if doc[2] <= at(cutoff)]
        load_products(warehouse, create_df(spark, "restaurant_docs", arrived_docs))
        assert bag(warehouse.read(DIM_PRODUCTS).drop("id")) == bag(
            build_product_history(arrived_docs)
        )
    full_load_df = PRODUCTS.versions(
        create_df(spark, "restaurant_docs", docs), crowded=True
    )
    assert bag(warehouse.read(DIM_PRODUCTS)) == bag(full_load_df)


def test_load_with_skewed_keys_leaves_no_checkpoint_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(history, "CROWDED_ABOVE", 1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    docs = [("r", None, at(f"2024-01-0{day}"), menu(dish=day)) for day in (1, 2, 3)]
    load_products(warehouse, create_df(spark, "restaurant_docs", docs))
    assert warehouse.read(DIM_PRODUCTS).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_later_document_in_same_second_supersedes_earlier_one(spark, warehouse):
    docs = [
        ("r", None, at("2024-01-01"), menu(kept=1, repriced=1)),
        ("r", None, at("2024-01-02 00:00:00.1"), menu(repriced=2, fleeting=1)),
        ("r", None, at("2024-01-02 00:00:00.9"), menu(kept=1, repriced=1)),
    ]
    for count in (2, 3):
        load_products(warehouse, create_df(spark, "restaurant_docs", docs[:count]))
    assert bag(warehouse.read(DIM_PRODUCTS).drop("id")) == bag(
        build_product_history(docs[:1])
    )


def test_repair_history_merges_late_arriving_documents(spark, warehouse):
    docs = generate_edge_case_tables(seed=3)["restaurant_docs"]
    load_products(warehouse, create_df(spark, "restaurant_docs", docs[::2]))
    late_df = create_df(spark, "restaurant_docs", docs[1::2])
    repair_history(
        warehouse, PRODUCTS, late_df, create_df(spark, "restaurant_docs", docs)
    )
    assert bag(warehouse.read(DIM_PRODUCTS).drop("id")) == bag(
        build_product_history(docs)
    )


def test_quarantines_null_menus_and_entries_without_id(spark, warehouse):
    entries = [*menu(p=1), None, {"_id": None, "name": "dish", "price": None}]
    docs = [("r", None, at("2024-01-01"), None)] * 2 + [
        ("r", None, at("2024-01-02"), entries)
    ]
    load_products(warehouse, create_df(spark, "restaurant_docs", docs))
    rejected_df = warehouse.read(REJECTED_MENUS).select("position", "reason")
    assert bag(rejected_df) == bag(
        [(None, "no_menu"), (1, "no_product_id"), (2, "no_product_id")]
    )


def test_as_of_lookup_returns_effective_version_or_falls_back_to_earliest(
    spark, crowding
):
    rng = random.Random(5)
    base_ts = at("2024-10-06 02:00:00")
    starts = {
        key: sorted(rng.sample(range(600), count))
        for key, count in {"busy": 90, "quiet": 3}.items()
    }
    versions = [
        (key, base_ts + timedelta(seconds=second), second)
        for key in starts
        for second in starts[key]
    ]
    probes = [
        (key, second)
        for key in ("busy", "quiet", "unknown", None)
        for second in [None, *range(-3, 620)]
    ]
    rows = [
        (key, second, None if second is None else base_ts + timedelta(seconds=second))
        for key, second in probes
    ]

    def get_expected_start(key, second):
        prior_starts = [
            start
            for start in starts.get(key, [])
            if second is not None and start <= second
        ]
        return max(prior_starts, default=starts.get(key, [None])[0])

    lookup = History.measured(
        create_df(spark, "key STRING, active_from TIMESTAMP_NTZ, start INT", versions),
        ["key"],
    )
    result_df = lookup.as_of(
        create_df(spark, "key STRING, second INT, ts TIMESTAMP_NTZ", rows),
        "ts",
        {"start": "found"},
    )
    assert lookup.crowded == (history.CROWDED_ABOVE < 90)
    assert bag(result_df.drop("ts")) == bag(
        (*probe, get_expected_start(*probe)) for probe in probes
    )


def test_overlapping_versions_raise_integrity_error(spark):
    versions = [
        ("a", at("2024-01-01"), at("2024-01-03")),
        ("a", at("2024-01-02"), OPEN_END),
    ]
    versions_df = create_df(
        spark,
        "key STRING, active_from TIMESTAMP_NTZ, active_to TIMESTAMP_NTZ",
        versions,
    )
    with pytest.raises(IntegrityError, match="overlap"):
        check_no_overlaps(versions_df, ["key"])
