"""Entity resolution from POS outlet names to the shop names used by the leasing office."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, struct, when

from tillwise.functions.text import normalise_name
from tillwise.operators import filter_without_pushdown
from tillwise.operators.ordering import last_per_key, with_position
from tillwise.operators.similarity import find_best_matches
from tillwise.operators.skew import skew_join
from tillwise.session import checkpoint, repartition_for_compute, stage

# Minimum similarity score for each match type.
FUZZY_CUTOFF = 0.6
KNOWN_OUTLET_CUTOFF = 0.7
BRAND_CUTOFF = 0.8
LISTED_SHOP_CUTOFF = 0.85

# The approximate search is guaranteed to find the best shop if it scores at least this value.
EXACT_SEARCH_CUTOFF = 0.8

# Match methods in priority order.
MATCHED_METHODS = (
    "confirmed",
    "code_match",
    "combined_exact",
    "combined_fuzzy",
    "exact",
    "fuzzy",
)
METHODS = (*MATCHED_METHODS, "unmatched", "gto_only")

BRAND_ATTRIBUTES = ("bridge_brand", "bridge_shop_name", "customer_group", "lease_no")
MAPPING_COLUMNS = (
    "campaign_name",
    "gto_name",
    "confirmed_gto_name",
    "method",
    "customer_group",
    "lease_no",
)
SHOP_COLUMNS = ("method", "final_gto_name", "customer_group", "lease_no")

_IS_OUTLET = "known IS NOT NULL"


def count_names(tables: list[DataFrame], column: str) -> DataFrame:
    """Count rows (`n_rows`) per non-blank normalised name across tables. Each raw value is normalised only once."""
    raw_counts = (
        reduce(DataFrame.union, (table.select(column) for table in tables))
        .groupBy(column)
        .count()
    )
    names = filter_without_pushdown(
        raw_counts.withColumn(column, normalise_name(column)), f"{column} != ''"
    )
    return names.groupBy(column).agg(F.sum("count").alias("n_rows"))


def distinct_outlet_names(tables: list[DataFrame]) -> DataFrame:
    return count_names(tables, "outlet_name").drop("n_rows")


def distinct_shop_names(tables: list[DataFrame]) -> DataFrame:
    return count_names(tables, "shop_name").drop("n_rows")


def flag_known(outlets: DataFrame, known_outlets: DataFrame | None) -> DataFrame:
    """Add a `known` flag for outlet names in `known_outlets`, the outlets of the combined POS data."""
    if known_outlets is None:
        return outlets.withColumn("known", lit(False))
    return outlets.join(
        known_outlets.selectExpr("outlet_name", "true AS known"), "outlet_name", "left"
    ).fillna(False)


def _merge_by_name(*dfs: DataFrame) -> DataFrame:
    """Merge the inputs into one row per `name`, emulating a full outer join with a single shuffle."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.groupBy("name").agg(
        *(expr(f"max({column}) AS {column}") for column in unioned.columns[1:])
    )


def _build_name_directory(*dfs: DataFrame) -> DataFrame:
    return checkpoint(repartition_for_compute(_merge_by_name(*dfs), "name"))


def _to_shop_entries(shops: DataFrame) -> DataFrame:
    return shops.selectExpr("shop_name AS name", "true AS is_shop")


def _to_outlet_entries(outlets: DataFrame) -> DataFrame:
    return outlets.selectExpr(
        "outlet_name AS name",
        "known" if "known" in outlets.columns else "true AS known",
    )


def _prepare_listings(outlet_codes: DataFrame) -> DataFrame:
    """Key the outlet list by normalised brand `name`. `max(listing)` selects a brand's first row."""
    listing_sql = "(-row_no AS earliness, brand AS bridge_brand, shop_name AS bridge_shop_name, customer_group, lease_no)"
    keys = normalise_name("brand").alias("name"), normalise_name("shop_name").alias(
        "listed_name"
    )
    return outlet_codes.select(
        *keys, "row_no", expr(listing_sql).alias("listing")
    ).filter("name != ''")


def _to_listed_name_entries(listings: DataFrame) -> DataFrame:
    return listings.filter("listed_name != ''").selectExpr(
        "listed_name AS name", "true AS is_listed"
    )


def _build_shop_pool(directory: DataFrame, cutoff_sql: str) -> DataFrame:
    return directory.selectExpr(
        "'shop' AS pool",
        "name",
        "is_shop IS TRUE AS is_candidate",
        f"{cutoff_sql} AS cutoff",
    )


def _build_brand_pool(directory: DataFrame, query_condition: str) -> DataFrame:
    cutoff_sql = f"if({query_condition}, {BRAND_CUTOFF}d, NULL)"
    return directory.selectExpr(
        "'brand' AS pool",
        "name",
        "listing IS NOT NULL AS is_candidate",
        f"{cutoff_sql} AS cutoff",
    )


def _bridge_listings_to_shops(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a `bridge` struct per listing that matches a shop. `max(bridge)` selects a brand's last such listing."""
    shop_matches = matches.filter(f"pool = 'shop' AND score >= {LISTED_SHOP_CUTOFF}d")
    matched_listings = listings.join(
        shop_matches.withColumnRenamed("name", "listed_name"), "listed_name"
    )
    return matched_listings.selectExpr(
        "name", "struct(row_no, candidate AS shop) AS bridge"
    )


def _get_nearest_listing(directory: DataFrame, matches: DataFrame) -> DataFrame:
    brands = directory.filter("listing IS NOT NULL").selectExpr(
        "name AS candidate", "listing AS nearest_listing"
    )
    return (
        matches.filter("pool = 'brand'")
        .join(brands, "candidate")
        .select("name", "nearest_listing")
    )


def match_outlets(
    outlets: DataFrame,
    shops: DataFrame,
    cutoff: float = FUZZY_CUTOFF,
    exact: bool = True,
) -> DataFrame:
    """Match each outlet to its most similar shop. Unless `exact`, matches below `EXACT_SEARCH_CUTOFF` may be missed."""
    directory = _build_name_directory(
        _to_outlet_entries(outlets), _to_shop_entries(shops)
    )
    names = _build_shop_pool(directory, f"if({_IS_OUTLET}, {cutoff}d, NULL)")
    return find_best_matches(names, 0.0 if exact else EXACT_SEARCH_CUTOFF).selectExpr(
        "name AS outlet_name",
        "CASE WHEN candidate = name THEN 'exact' WHEN score > 0 THEN 'fuzzy' ELSE 'unmatched' END AS method",
        "candidate AS gto_name",
        "score",
    )


def build_brand_bridge(outlet_codes: DataFrame, shops: DataFrame) -> DataFrame:
    """Map each brand to the shop of its last matched listing and the owner and lease of its first listing."""
    listings = _prepare_listings(outlet_codes)
    directory = _build_name_directory(
        _to_listed_name_entries(listings), _to_shop_entries(shops)
    )
    matches = find_best_matches(
        _build_shop_pool(directory, f"if(is_listed, {LISTED_SHOP_CUTOFF}d, NULL)")
    )
    brands = _merge_by_name(
        _bridge_listings_to_shops(listings, matches), listings.select("name", "listing")
    ).filter("bridge IS NOT NULL")
    return brands.selectExpr(
        "name AS brand",
        "bridge.shop AS gto_name",
        *(f"listing.{name}" for name in BRAND_ATTRIBUTES),
    )


def match_brand_attributes(outlets: DataFrame, outlet_codes: DataFrame) -> DataFrame:
    """Return each outlet name with the owner and lease of its most similar listed brand."""
    directory = _build_name_directory(
        _to_outlet_entries(outlets),
        _prepare_listings(outlet_codes).select("name", "listing"),
    )
    nearest = _get_nearest_listing(
        directory, find_best_matches(_build_brand_pool(directory, _IS_OUTLET))
    )
    all_outlets = _merge_by_name(directory.filter(_IS_OUTLET).select("name"), nearest)
    return all_outlets.selectExpr(
        "name AS outlet_name", *(f"nearest_listing.{name}" for name in BRAND_ATTRIBUTES)
    )


def _empty_df(spark: SparkSession, *columns: str) -> DataFrame:
    return spark.range(0).selectExpr(
        "id AS row_no", *(f"string(NULL) AS {column}" for column in columns)
    )


def build_shop_mapping(
    outlets: DataFrame,
    shops: DataFrame,
    confirmed: DataFrame | None = None,
    outlet_codes: DataFrame | None = None,
    search_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each outlet name to a shop using the first of `MATCHED_METHODS` that applies, and append unmatched shops.

    `outlets` has `outlet_name`, plus a `known` flag if some names are absent from the combined POS data; the two
    `combined_` methods apply only to known names. `confirmed` holds the manual matches. A single similarity join
    matches outlets to shops, listed names to shops, and outlets to brands. `search_fn` can replace that join,
    and must return the same matches as a materialised DataFrame.
    """
    if confirmed is None:
        confirmed = _empty_df(
            outlets.sparkSession, "campaign_name", "confirmed_gto_name"
        )
    if outlet_codes is None:
        outlet_codes = _empty_df(
            outlets.sparkSession, "shop_name", "brand", "customer_group", "lease_no"
        )
    listings = _prepare_listings(outlet_codes)
    directory = _build_name_directory(
        _to_outlet_entries(outlets),
        _to_shop_entries(shops),
        _to_listed_name_entries(listings),
        listings.select("name", "listing"),
        confirmed.selectExpr("campaign_name AS name", "confirmed_gto_name"),
    )
    is_unconfirmed = f"{_IS_OUTLET} AND confirmed_gto_name IS NULL"
    shop_cutoff = f"CASE WHEN {is_unconfirmed} THEN {FUZZY_CUTOFF}d WHEN is_listed THEN {LISTED_SHOP_CUTOFF}d END"
    may_need_brand = f"{is_unconfirmed} AND (known AND is_shop) IS NOT TRUE"
    names = _build_shop_pool(directory, shop_cutoff).union(
        _build_brand_pool(directory, may_need_brand)
    )
    matches = search_fn(names) if search_fn else checkpoint(find_best_matches(names))

    match_results = _merge_by_name(
        directory.select("name", "known", "confirmed_gto_name", "listing"),
        matches.filter("pool = 'shop'").selectExpr(
            "name", "candidate AS nearest_shop", "score"
        ),
        _bridge_listings_to_shops(listings, matches),
        _get_nearest_listing(directory, matches),
    )
    method_sql = f"""
        CASE WHEN confirmed_gto_name IS NOT NULL THEN 'confirmed'
             WHEN bridge IS NOT NULL THEN 'code_match'
             WHEN known AND nearest_shop = name THEN 'combined_exact'
             WHEN known AND score >= {KNOWN_OUTLET_CUTOFF}d THEN 'combined_fuzzy'
             WHEN nearest_shop = name THEN 'exact'
             WHEN nearest_shop IS NOT NULL THEN 'fuzzy'
             ELSE 'unmatched' END AS method"""
    listing_sql = "CASE WHEN method = 'code_match' THEN listing WHEN method IN ('exact', 'fuzzy') THEN nearest_listing END"
    resolved = (
        match_results.filter(_IS_OUTLET)
        .selectExpr("*", method_sql)
        .selectExpr(
            "name AS campaign_name",
            "coalesce(confirmed_gto_name, bridge.shop, nearest_shop, '') AS gto_name",
            "confirmed_gto_name",
            "method",
            f"({listing_sql}).customer_group AS customer_group",
            f"({listing_sql}).lease_no AS lease_no",
        )
    )
    all_shops = directory.filter("is_shop").selectExpr("name AS shop_name")
    return stage(append_unmatched_shops(checkpoint(resolved), all_shops))


def append_unmatched_shops(resolved: DataFrame, shops: DataFrame) -> DataFrame:
    """Append a `gto_only` row for each shop that no outlet name maps to."""
    shop_rows = shops.selectExpr(
        "'' AS campaign_name", "shop_name AS gto_name", "'gto_only' AS method"
    )
    unmatched_shops = shop_rows.join(
        resolved.select("gto_name").distinct(), "gto_name", "left_anti"
    )
    return resolved.unionByName(unmatched_shops, allowMissingColumns=True)


def _normalise_edits(edits: DataFrame) -> DataFrame:
    normalised = edits.withColumns(
        {name: normalise_name(name) for name in ("campaign_name", "confirmed_gto_name")}
    )
    return normalised.filter("campaign_name != ''").replace(
        "", None, ["confirmed_gto_name"]
    )


def confirmations(
    edits: DataFrame | None, stored_confirmations: DataFrame | None = None
) -> DataFrame | None:
    """Return the latest manual match per name (campaign_name, confirmed_gto_name, row_no); a null shop clears it.

    The last saved edit takes precedence, unless a stored confirmation was made after that edit was logged.
    """
    if edits is None:
        return stored_confirmations
    history = _normalise_edits(edits.filter("saved")).selectExpr(
        "campaign_name", "confirmed_gto_name", "row_no", "0 AS later"
    )
    if stored_confirmations is not None:
        history = history.unionByName(stored_confirmations.withColumn("later", lit(1)))
    return last_per_key(history, ["campaign_name"], struct("row_no", "later")).drop(
        "later"
    )


def extract_confirmations(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the confirmed matches of an edited mapping, versioned by the edit log's highest `row_no`."""
    max_row_no = edits.agg(F.max("row_no")).scalar()
    confirmed = mapping.filter("confirmed_gto_name IS NOT NULL")
    return confirmed.select(
        "campaign_name", "confirmed_gto_name", max_row_no.alias("row_no")
    )


def apply_edits(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge pending manual matches into a mapping, confirm its automatic matches, and drop stale `gto_only` rows."""
    pending = last_per_key(
        _normalise_edits(edits.filter("NOT saved")).dropna(subset="confirmed_gto_name"),
        ["campaign_name"],
    )
    edited = mapping.join(
        pending.selectExpr("campaign_name", "confirmed_gto_name AS chosen"),
        "campaign_name",
        "left",
    )
    edited = edited.withColumns(
        {
            "gto_name": coalesce("chosen", "gto_name"),
            "method": expr("if(chosen IS NULL, method, 'confirmed')"),
        }
    )
    confirmed_name = when(col("method").isin(*MATCHED_METHODS), col("gto_name"))
    edited = edited.withColumn("confirmed_gto_name", confirmed_name).select(
        *MAPPING_COLUMNS
    )
    unmatched_shops = mapping.filter("method = 'gto_only'").selectExpr(
        "gto_name AS shop_name"
    )
    return append_unmatched_shops(
        edited.filter("method != 'gto_only'"), unmatched_shops
    )


def count_by_method(mapping: DataFrame) -> DataFrame:
    """Count rows per method, including zero counts, along with the totals of resolved and unmatched names."""
    counts = mapping.agg(
        *(expr(f"count_if(method = '{method}') AS {method}") for method in METHODS)
    )
    totals = counts.selectExpr(
        "*", f"{' + '.join(MATCHED_METHODS)} AS n_resolved", "unmatched AS n_unmatched"
    )
    per_method = totals.unpivot(
        ["n_resolved", "n_unmatched"], list(METHODS), "method", "n_names"
    )
    return per_method.select("method", "n_names", "n_resolved", "n_unmatched")


def build_review_list(mapping: DataFrame) -> DataFrame:
    """Return outlet names with their final match, numbered for review: unmatched first, then by name."""
    names = _select_outlet_rows(mapping).select(
        "campaign_name", "method", "final_gto_name"
    )
    return with_position(names, col("method") != "unmatched", "campaign_name")


def _select_outlet_rows(mapping: DataFrame) -> DataFrame:
    return mapping.filter("method != 'gto_only'").selectExpr(
        "campaign_name",
        "method",
        "nullif(gto_name, '') AS final_gto_name",
        "customer_group",
        "lease_no",
    )


def attach_shops(
    df: DataFrame, mapping: DataFrame, outlet: str = "outlet_name"
) -> DataFrame:
    """Join `method`, `final_gto_name`, `customer_group` and `lease_no` on outlet name, preserving the row count.

    The mapping grows with the number of outlets, so it has no broadcast hint. Spark broadcasts it while it is small;
    otherwise skewed outlet keys are salted. Skew detection scans the outlet names, so pass a materialised DataFrame.
    """

    def with_join_key(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("campaign_name", normalise_name(outlet))

    joined = skew_join(
        df,
        _select_outlet_rows(mapping),
        "campaign_name",
        "left",
        prepare_left=with_join_key,
    )
    return joined.drop("campaign_name").fillna("unmatched", ["method"])


def filter_matched_facts(facts: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """Return the facts whose outlet resolves to a shop.

    With no mapping and no `final_gto_name` column, all facts are kept and the outlet name is used as the shop name.
    """
    if mapping is None and "final_gto_name" in facts.columns:
        return facts.filter("final_gto_name IS NOT NULL")
    if mapping is None:
        return facts.withColumn(
            "final_gto_name", nullif(normalise_name("outlet_name"), lit(""))
        )
    return attach_shops(facts, mapping).filter("final_gto_name IS NOT NULL")
