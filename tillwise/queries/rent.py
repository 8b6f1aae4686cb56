"""Queries that model the drivers of tenant rent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import least_squares
from tillwise.operators.model_checks import COEFFICIENT_COLUMNS
from tillwise.operators.rent_lasso import active_months
from tillwise.operators.tenants import join_trade_type
from tillwise.plans.tenant_reports import publish_rent_model, publish_rent_regression
from tillwise.queries import facts_in, resolve_output_folder, read_rents
from tillwise.session import checkpoint, stage
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import TENANT_LEASES
from tillwise.sources.storage import write_table

RENT_COLUMN = "gto_rent"
TRADE_KEYS = ("trade_type",)
TRAFFIC_AND_AREA_FEATURES = ("txn_count", "customer_count", "nla_sqft")
RENT_MODEL_FEATURES = {
    "area": ("nla_sqft",),
    "traffic": TRAFFIC_AND_AREA_FEATURES,
    "full": ("gto_amount", *TRAFFIC_AND_AREA_FEATURES),
}


def _read_rents_with_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_trade_type(
        read_rents(spark, data_dir), RawTables(spark, data_dir).required(TENANT_LEASES)
    )


def rent_lasso(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a Lasso regression of rent on campaigns' active months, controlling for area, traffic and seasonality."""
    return publish_rent_model(
        facts_in(spark, data_dir),
        read_rents(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def rent_campaign_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each campaign's effect on rent and its significance. Concurrent campaigns share their effect."""
    return publish_rent_regression(
        facts_in(spark, data_dir),
        read_rents(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def rent_regression_by_trade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = RENT_COLUMN,
    features: Sequence[str] = TRAFFIC_AND_AREA_FEATURES,
    keys: Sequence[str] = TRADE_KEYS,
    allow_collinear: bool = False,
) -> DataFrame:
    """Fit a standardised rent regression per trade type, writing undersized or collinear groups to `unfitted_groups`.

    With `allow_collinear`, collinear groups are fitted too, and the effect is shared among the collinear features.
    """
    rents = _read_rents_with_trade_type(spark, data_dir)
    models = checkpoint(
        least_squares.fit(
            rents, target, features, keys, allow_collinear=allow_collinear
        )
    )
    write_table(
        least_squares.unfitted_groups(models, keys),
        f"{resolve_output_folder(spark, out_dir)}/unfitted_groups",
    )
    return least_squares.coefficients(models).select(
        *keys, *COEFFICIENT_COLUMNS, "n_obs"
    )


def rent_feature_vif(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = RENT_MODEL_FEATURES["full"],
    max_features: int | None = least_squares.MAX_VIF_FEATURES,
) -> DataFrame:
    """Compute variance inflation factors to detect multicollinearity among the rent predictors.

    Warns and returns an empty result if there are more than `max_features` features. None disables the limit.
    """
    return least_squares.variance_inflation(
        read_rents(spark, data_dir), RENT_COLUMN, features, max_features
    )


def rent_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three nested rent models, listing their significant predictors and flagging the best model."""
    return least_squares.compare_models(
        read_rents(spark, data_dir), RENT_COLUMN, RENT_MODEL_FEATURES
    )


def rent_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each trade type's rent regression with three-fold cross-validation."""
    return least_squares.cross_validate(
        _read_rents_with_trade_type(spark, data_dir),
        RENT_COLUMN,
        TRAFFIC_AND_AREA_FEATURES,
        TRADE_KEYS,
    )


def rent_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete rent statement with its trade type's regression to find tenants that over- or underpay."""
    rents = _read_rents_with_trade_type(spark, data_dir)
    models = stage(
        least_squares.fit(rents, RENT_COLUMN, TRAFFIC_AND_AREA_FEATURES, TRADE_KEYS)
    )
    return least_squares.residuals(
        rents, models, RENT_COLUMN, TRAFFIC_AND_AREA_FEATURES, TRADE_KEYS
    ).select(
        "row_no",
        "shop_name",
        "trade_type",
        "month_start",
        RENT_COLUMN,
        "predicted",
        "residual",
        "std_resid",
    )


def campaign_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each campaign was redeemed at any outlet, used as the Lasso's campaign features."""
    return active_months(facts_in(spark, data_dir))
