"""Test fuzzy name matching and shop name resolution against a brute-force, all-pairs reference."""

import random
from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tests.support import assert_rows_equal, normalise_key, read_rows
from tillwise.operators import similarity
from tillwise.operators.name_tree import NameTree
from tillwise.operators.resolution import METHODS, match_outlets, filter_matched_facts
from tillwise.operators.similarity import find_best_matches, update_best_matches
from tillwise.plans.shop_mapping import get_tenant_shops
from tillwise.queries import shop_names
from tillwise.session import stage
from tillwise.sources import schemas
from tillwise.sources.raw import RawTables

NAMES_SCHEMA = "pool string, name string, is_candidate boolean, cutoff double"


def find_best_match(name, candidates, cutoff):
    scored = (
        (SequenceMatcher(None, candidate, name, autojunk=False).ratio(), candidate)
        for candidate in candidates
    )
    score, candidate = max(scored, default=(0, None))
    return (candidate, score) if score >= cutoff else (None, None)


class ReferenceResolver:
    """Reference implementation that applies the name resolution rules to one name at a time."""

    def __init__(self, folder):
        def read_distinct_names(column, *tables):
            return {
                normalise_key(row[column])
                for table in tables
                for row in read_rows(folder, table)
            } - {""}

        def read_sorted_rows(table):
            return sorted(read_rows(folder, table), key=lambda row: row["row_no"])

        self.shops = read_distinct_names(
            "shop_name", schemas.GTO_SALES, schemas.GTO_RENTS, schemas.TENANT_LEASES
        )
        redemption_outlets = read_distinct_names(
            "outlet_name", schemas.MALL_REDEMPTIONS, schemas.BRAND_REDEMPTIONS
        )
        self.outlets = redemption_outlets | read_distinct_names(
            "outlet_name", schemas.MEMBER_TRANSACTIONS
        )
        self.brands, self.bridge = {}, {}
        for row in read_sorted_rows(schemas.OUTLET_CODES):
            if brand := normalise_key(row["brand"]):
                self.brands.setdefault(
                    brand,
                    (
                        row["brand"],
                        row["shop_name"],
                        row["customer_group"],
                        row["lease_no"],
                    ),
                )
                if shop := find_best_match(
                    normalise_key(row["shop_name"]), self.shops, 0.85
                )[0]:
                    self.bridge[brand] = shop
        edits = [
            (
                normalise_key(edit["campaign_name"]),
                normalise_key(edit["confirmed_gto_name"]),
                edit["saved"],
            )
            for edit in read_sorted_rows(schemas.MAPPING_EDITS)
        ]
        self.saved = {name: shop for name, shop, saved in edits if saved and name}
        self.pending = {
            name: shop for name, shop, saved in edits if not saved and name and shop
        }
        self.resolved = {name: self.resolve(name) for name in redemption_outlets}
        unmatched_shops = self.shops - {shop for shop, *_ in self.resolved.values()}
        self.mapping = [(name, *row) for name, row in self.resolved.items()]
        self.mapping += [("", shop, "gto_only", None, None) for shop in unmatched_shops]

    def brand_of(self, name):
        return self.brands.get(find_best_match(name, self.brands, 0.8)[0], (None,) * 4)

    def resolve(self, name):
        shop, score = find_best_match(name, self.shops, 0.6)
        if self.saved.get(name):
            return self.saved[name], "confirmed", None, None
        if name in self.bridge:
            return self.bridge[name], "code_match", *self.brands[name][2:]
        if shop is None:
            return "", "unmatched", None, None
        if name in self.outlets and score >= 0.7:
            return (
                shop,
                "combined_exact" if score == 1 else "combined_fuzzy",
                None,
                None,
            )
        return shop, "exact" if score == 1 else "fuzzy", *self.brand_of(name)[2:]

    def attached(self, outlet):
        name = normalise_key(outlet)
        if name not in self.resolved:
            self.resolved[name] = self.resolve(name)
        shop, method, *tenant_attrs = self.resolved[name]
        return method, shop or None, *tenant_attrs

    def shop_of(self, fact):
        return self.attached(fact.outlet_name)[1]


get_reference_resolver = cache(ReferenceResolver)


def summarise_activity(facts):
    points = sum(fact.points_earned or 0.0 for fact in facts)
    return (
        points,
        sum(fact.amount for fact in facts),
        len({fact.receipt_no for fact in facts}),
    )


@pytest.mark.parametrize(
    ("alphabet", "longest"),
    [("ab ", 9), ("abcde", 14), ("abcdefghij 0é茶🌸", 25), ("abcd ", 90)],
)
def test_similarity_join_matches_brute_force(spark, alphabet, longest):
    rng = random.Random(longest)

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    def add_typos(name):
        return (
            "".join(
                rng.choice([char] * 6 + ["", random_string(1), char + random_string(1)])
                for char in name
            )
            or name
        )

    pools = {
        pool: sorted({random_string(rng.randint(1, longest)) for _ in range(80)})
        for pool in ("one", "two")
    }
    cutoffs = {
        (pool, name): rng.choice([0.3, 0.6, 0.6, 0.8, 0.85])
        for pool, candidates in pools.items()
        for candidate in candidates
        for name in (add_typos(candidate), random_string(len(candidate)))
    }
    all_keys = {*cutoffs, *((pool, name) for pool in pools for name in pools[pool])}
    names = [
        (pool, name, name in pools[pool], cutoffs.get((pool, name)))
        for pool, name in all_keys
    ]
    expected = [
        (pool, name, *find_best_match(name, pools[pool], cutoff))
        for (pool, name), cutoff in cutoffs.items()
    ]
    assert_rows_equal(
        find_best_matches(spark.createDataFrame(names, NAMES_SCHEMA), block_size=7),
        expected,
        0,
    )


def test_score_is_asymmetric_and_ties_pick_lexicographically_last_candidate(spark):
    expected = [
        ("1", "diet", "tide", 0.25),
        ("2", "tide", "diet", 0.5),
        ("3", "shop x", "shop b", 5 / 6),
    ]
    names = [(pool, name, False, 0.1) for pool, name, _, _ in expected]
    candidates = [
        (pool, candidate, True, None) for pool, _, candidate, _ in expected
    ] + [("3", "shop a", True, None)]
    assert_rows_equal(
        find_best_matches(spark.createDataFrame(names + candidates, NAMES_SCHEMA)),
        expected,
    )


def test_exact_and_approximate_matches(spark, data_dir):
    resolver = get_reference_resolver(data_dir)
    best = {
        name: find_best_match(name, resolver.shops, 0.6) for name in resolver.outlets
    }
    methods = {
        name: (
            "exact"
            if name in resolver.shops
            else "fuzzy" if best[name][0] else "unmatched"
        )
        for name in best
    }
    assert_rows_equal(
        shop_names.match_outlet_names(spark, data_dir),
        [(name, methods[name], *best[name]) for name in best],
    )

    approx_matches = shop_names.approx_outlet_matches(spark, data_dir).collect()
    assert sorted(row.outlet_name for row in approx_matches) == sorted(best)
    for name, method, shop, score in approx_matches:
        assert (shop, score) == find_best_match(name, [shop] if shop else [], 0.6)
        assert method == (methods[name] if shop else "unmatched")
        assert (best[name][1] or 0) < 0.8 or score == best[name][1]


def test_approximate_search_matches_names_with_unit_numbers(spark):
    words = (
        "golden silver urban lucky royal",
        "maple harbour lotus cedar",
        "fashion bakery optics",
        "riverside central north park",
    )
    shops = [" ".join(name) for name in product(*map(str.split, words))]
    units = [
        f"#{floor:02}-{door:02}" for floor in range(1, 11) for door in range(1, 11)
    ]
    outlets = [f"{shop} {unit}" for shop, unit in zip(shops, units)]
    shops += [f"kiosk {unit}" for unit in units]
    dfs = spark.createDataFrame(zip(outlets), ["outlet_name"]), spark.createDataFrame(
        zip(shops), ["shop_name"]
    )
    assert_rows_equal(
        match_outlets(*dfs, exact=False),
        [(name, "fuzzy", *find_best_match(name, shops, 0.8)) for name in outlets],
    )


def spy_on_step(monkeypatch, step: str, target=similarity) -> list:
    """Patch a similarity join step and return a list that captures the DataFrame from each subsequent call."""
    captured, original = [], getattr(target, step)
    monkeypatch.setattr(
        target, step, lambda *args: captured.append(original(*args)) or captured[-1]
    )
    return captured


def count_joined_rows(monkeypatch, search) -> int:
    """Run a search and count the rows produced by its n-gram and name-tree joins, before filtering."""
    with monkeypatch.context() as patch:
        joins = spy_on_step(patch, "_meetings"), spy_on_step(
            patch, "_meetings", NameTree
        )
        search()
    return sum(df.count() for dfs in joins for df in dfs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_exact_search_joins_far_fewer_rows_than_cross_join(
    spark, sample_dir, monkeypatch, scale
):
    folder = str(Path(sample_dir).with_name(scale))
    ngram_joins = spy_on_step(monkeypatch, "_meetings")
    tree_joins = spy_on_step(monkeypatch, "_meetings", NameTree)
    query_count = (
        shop_names.match_outlet_names(spark, folder).filter("method != 'exact'").count()
    )
    joined_count = sum(df.count() for df in (ngram_joins[-1], *tree_joins))
    assert (
        joined_count
        < 0.5 * query_count * get_tenant_shops(RawTables(spark, folder)).count()
    )


def test_incremental_search_compares_only_changed_names(spark, monkeypatch):
    def search_and_verify(previous_df, shops, cutoffs):
        names = [
            ("p", name, name in shops, cutoffs.get(name)) for name in {*shops, *cutoffs}
        ]
        matches_df = stage(
            update_best_matches(spark.createDataFrame(names, NAMES_SCHEMA), previous_df)
        )
        expected = [
            (name, *find_best_match(name, shops, cutoff))
            for name, cutoff in cutoffs.items()
        ]
        assert_rows_equal(
            matches_df.filter("cutoff > 0").select("name", "candidate", "score"),
            expected,
        )
        return matches_df

    shops = ["alpha cafe", "beta books", "beta boots", "gamma gym"]
    cutoffs = {
        "alpha caff": 0.6,
        "beta book": 0.6,
        "gamma gym": 0.6,
        "gamma": 0.9,
        "delta deli": 0.6,
    }
    first_df = search_and_verify(None, shops, cutoffs)
    pair_dfs = spy_on_step(monkeypatch, "_pairs")
    second_df = search_and_verify(first_df, shops, cutoffs)
    assert [df.count() for df in pair_dfs] == [0, 0]
    shops = ["alpha cafe", "alpha caffe", "beta boots", "gamma gym", "delta deli"]
    search_and_verify(second_df, shops, cutoffs | {"gamma": 0.6, "alfa cafe": 0.6})


def test_brand_lookups(spark, data_dir):
    resolver = get_reference_resolver(data_dir)
    assert_rows_equal(
        shop_names.brand_bridge(spark, data_dir),
        [(b, shop, *resolver.brands[b]) for b, shop in resolver.bridge.items()],
    )
    assert_rows_equal(
        shop_names.outlet_brand_attributes(spark, data_dir),
        [(name, *resolver.brand_of(name)) for name in resolver.outlets],
    )


def test_shop_mapping_and_pending_edits(spark, data_dir, tmp_path):
    resolver = get_reference_resolver(data_dir)
    assert_rows_equal(
        shop_names.resolve_shop_names(spark, data_dir, tmp_path), resolver.mapping
    )

    edited_rows = []
    for name, shop, method, *tenant_attrs in resolver.mapping:
        shop, method = (
            (resolver.pending[name], "confirmed")
            if name in resolver.pending
            else (shop, method)
        )
        edited_rows.append(
            (
                name,
                shop,
                None if method in ("unmatched", "gto_only") else shop,
                method,
                *tenant_attrs,
            )
        )
    matched_shops = {row[2] for row in edited_rows}
    for _ in range(2):
        expected = [
            row
            for row in edited_rows
            if row[3] != "gto_only" or row[1] not in matched_shops
        ]
        assert_rows_equal(
            shop_names.apply_mapping_edits(spark, data_dir, tmp_path), expected
        )

    rerun_df = shop_names.resolve_shop_names(spark, data_dir, tmp_path).filter(
        "method = 'confirmed'"
    )
    assert_rows_equal(
        rerun_df.select("campaign_name", "gto_name"),
        [row[:2] for row in edited_rows if row[2]],
    )


def test_resolution_report(spark, data_dir, tmp_path):
    mapping = get_reference_resolver(data_dir).mapping
    counts = Counter(row[2] for row in mapping)
    resolved_count = len(mapping) - counts["unmatched"] - counts["gto_only"]
    expected = [
        (method, counts[method], resolved_count, counts["unmatched"])
        for method in METHODS
    ]
    assert_rows_equal(shop_names.resolution_report(spark, data_dir, tmp_path), expected)
    review_rows = (
        spark.read.parquet(f"{tmp_path}/review_list").orderBy("position").collect()
    )
    assert_rows_equal(shop_names.mapping_review_list(spark, data_dir), review_rows)
    assert [row.campaign_name for row in review_rows] == [
        name for _, name in sorted((bool(r[1]), r[0]) for r in mapping if r[0])
    ]


def test_shop_name_defaults_to_normalised_outlet_name_without_mapping(spark):
    facts_df = spark.createDataFrame(
        [(" Alpha Cafe",), ("",), (None,)], "outlet_name string"
    )
    assert_rows_equal(
        filter_matched_facts(facts_df, None),
        [(" Alpha Cafe", "alpha cafe"), ("", None), (None, None)],
    )
