"""Housing features for the models, as SQL expressions over a block group's census counts and ``area``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

FEATURE_EXPRESSIONS = {
    "renter_share": "try_divide(renter_count, owner_count + renter_count)",
    "vacancy_share": "try_divide(vacant_count, owner_count + renter_count + vacant_count)",
    "log_rent": "ln(median_rent)",
    "log_density": "ln(try_divide(owner_count + renter_count, area))",
    "log_renters": "log1p(renter_count)",
}


def with_area_features(areas: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add the named feature columns. Each is null where it cannot be computed."""
    return areas.selectExpr(
        "*", *(f"{FEATURE_EXPRESSIONS[name]} AS {name}" for name in feature_names)
    )


def imputed_feature_exprs(feature_names: Sequence[str]) -> dict[str, str]:
    """Return SQL for zero-imputed features and missing-value indicators, so a linear model can learn fill values."""
    imputed = {
        name: f"coalesce({FEATURE_EXPRESSIONS[name]}, 0D)" for name in feature_names
    }
    return imputed | {
        f"{name}_unknown": f"double({FEATURE_EXPRESSIONS[name]} IS NULL)"
        for name in feature_names
    }
