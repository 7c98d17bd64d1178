"""Feature preparation: missing counts, means, mean imputation, the discount filter and z-scores.

Each statistic is one aggregate over the data (a partial aggregate per task
plus a tiny final merge); only the handful of resulting scalars reach the
driver, where they become literals of the next stage's projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.schema import TRAINING_FEATURES, require_columns

DISCOUNT = "discount_percentage"


def _value(c: str) -> Column:
    """The feature as a double, with NaN treated as missing."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def missing_and_mean_columns(features: list[str]) -> list[Column]:
    """Null counts (NaN not counted) and means ignoring null and NaN, computed in one pass."""
    cols = [F.count(F.lit(1)).alias("n_rows")]
    cols += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in features]
    cols += [F.avg(_value(c)).alias(f"mean_{c}") for c in features]
    return cols


def count_missing(df: DataFrame, features: list[str] = TRAINING_FEATURES) -> DataFrame:
    """One row: ``n_rows`` and the number of nulls in each feature (NaN and zeros are values)."""
    require_columns(df, features)
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in features])


def feature_means(df: DataFrame, features: list[str] = TRAINING_FEATURES) -> DataFrame:
    """One row: the mean of each feature over non-null, non-NaN values (null when there is none)."""
    require_columns(df, features)
    return df.agg(*[F.avg(_value(c)).alias(f"mean_{c}") for c in features])


def collect_means(df: DataFrame, features: list[str] = TRAINING_FEATURES) -> dict[str, float]:
    """The feature means as driver scalars; fails naming any feature that has no value at all."""
    row = feature_means(df, features).first()
    means = {c: row[f"mean_{c}"] for c in features}
    empty = [c for c, m in means.items() if m is None]
    if empty:
        raise ValueError(f"Cannot impute: no non-null, non-NaN value in columns {empty}")
    return means


def impute_with(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Replace null and NaN in each feature by the given mean; features become doubles."""
    return df.withColumns({c: F.coalesce(_value(c), F.lit(float(m))) for c, m in means.items()})


def impute_means(df: DataFrame, features: list[str] = TRAINING_FEATURES) -> DataFrame:
    """Fill null and NaN with each feature's mean over all rows given; no row is dropped."""
    require_columns(df, features)
    return impute_with(df, collect_means(df, features))


def filter_valid_discount(df: DataFrame, col: str = DISCOUNT) -> DataFrame:
    """Keep rows with 0 <= discount <= 100, both ends included; null and NaN are dropped."""
    d = F.col(col)
    return df.where(d.between(0, 100) & ~F.isnan(d))


def prepare_features(df: DataFrame, features: list[str] = TRAINING_FEATURES) -> DataFrame:
    """Impute with means over all rows (including rows dropped next), then keep valid discounts."""
    return filter_valid_discount(impute_means(df, features))


def standard_scaler_stats(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float | None]]:
    """Mean and sample standard deviation of each feature, one aggregate pass."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in features]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def z_score(c: Column | str, mean: Column | float | None, std: Column | float | None) -> Column:
    """(x - mean) / std, or 0 where std is 0 or undefined."""
    x = F.col(c) if isinstance(c, str) else c
    m = mean if isinstance(mean, Column) else F.lit(mean).cast("double")
    s = std if isinstance(std, Column) else F.lit(std).cast("double")
    return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((x.cast("double") - m) / s)


def standardize(df: DataFrame, features: list[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature>`` columns: z-scores with the mean and sample standard deviation over ``df``."""
    return standardize_with(df, standard_scaler_stats(df, features), prefix)


def standardize_with(df: DataFrame, stats: dict[str, tuple[float, float | None]], prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature>`` columns with a known mean and standard deviation of each feature."""
    return df.withColumns({f"{prefix}{c}": z_score(c, *stats[c]) for c in stats})
