"""The forecast features and the look-ahead label, computed in one pass per series.

Every feature counts rows, not minutes. The label is the maximum of the next
``label_width`` rows, current row excluded: a trailing maximum ending at row
``i + label_width``, shifted back. Requiring that row to exist leaves the last
``label_width`` rows of each series unlabelled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.functions.scalar import C_CLASS, mask_value
from fluxcast.operators.series import (DEFAULT_BLOCK_ROWS, MICROS_PER_DAY, SeriesSpec,
                                       owned_rows, prepared_series)
from fluxcast.operators.windows import (Trailing, forward_fill, guarded, lag_rows, lead_rows,
                                        trailing_windows, upward_crossing)

LABEL = "max_24h_la"


@dataclass(frozen=True)
class FeatureParams:
    """Window settings; the defaults are those of the minute-cadence forecaster."""

    fill_limit: int = 10
    lags: tuple[int, ...] = (15, 60, 120, 1440)
    roll_width: int = 720
    roll_min: int = 576
    label_width: int = 1440
    label_min: int = 1152
    diff_step: int = 5
    crossing_threshold: float = C_CLASS
    label_name: str = LABEL

    @property
    def lag_names(self) -> list[str]:
        return [f"lag_{n}" for n in self.lags]

    @property
    def roll_max(self) -> str:
        return f"roll_max_{self.roll_width}"

    @property
    def roll_std(self) -> str:
        return f"roll_std_{self.roll_width}"

    @property
    def roll_mean(self) -> str:
        return f"roll_mean_{self.roll_width}"

    @property
    def deriv_1(self) -> str:
        return f"deriv_1_{self.diff_step}"

    @property
    def deriv_2(self) -> str:
        return f"deriv_2_{self.diff_step}"

    @property
    def crossings(self) -> str:
        return f"roll_c_class_cross_{self.roll_width}"

    @property
    def feature_names(self) -> list[str]:
        """Model inputs other than the value itself, in their fixed order."""
        return [*self.lag_names, self.roll_max, self.roll_std, self.roll_mean,
                self.deriv_1, self.deriv_2, self.crossings]

    @property
    def back(self) -> int:
        """Rows of history a feature at row i reads, fill included."""
        return max(max(self.lags, default=0), 2 * self.diff_step, self.roll_width) + self.fill_limit

    @property
    def fwd(self) -> int:
        return self.label_width


MINUTE_FEATURES = FeatureParams()
HOURLY_FEATURES = FeatureParams(lags=(1, 2, 3, 24), roll_width=12, roll_min=9, label_width=24,
                                label_min=19, diff_step=1)

# The model inputs in their fixed order, the value first.
MODEL_INPUTS = ["xrsb_flux", *MINUTE_FEATURES.feature_names]


def add_features(prepared: DataFrame, spec: SeriesSpec, params: FeatureParams = MINUTE_FEATURES,
                 value: str = "x", masked: str | None = "masked", out_value: str = "xrsb_flux",
                 fill: bool = True) -> DataFrame:
    """Add the label and every feature to a halo-blocked series (``series.prepared_series``).

    ``value`` is masked by ``masked`` (if given), forward-filled with ``fill_limit`` (if
    ``fill``) and becomes ``out_value``; all features are computed on it.
    """
    p = params
    v0 = mask_value(value, F.col(masked)) if masked else F.col(value)
    df = prepared.withColumn(out_value, forward_fill(v0, spec, p.fill_limit) if fill else v0)
    d = p.diff_step
    df = df.select(
        "*",
        *[lag_rows(out_value, spec, n).alias(name) for n, name in zip(p.lags, p.lag_names)],
        lag_rows(out_value, spec, d).alias("_lag_d"),
        lag_rows(out_value, spec, 2 * d).alias("_lag_2d"),
        upward_crossing(out_value, lag_rows(out_value, spec, 1), p.crossing_threshold)
        .cast("int").alias("_cross"),
    )
    if p.label_width % p.roll_width == 0:
        df = trailing_windows(df, spec, [
            Trailing(out_value, p.roll_width, ("max", "sum", "count", "std"), "_roll"),
            Trailing("_cross", p.roll_width, ("sum", "count"), "_cr"),
            Trailing(out_value, p.label_width, ("max", "count"), "_lab"),
        ], sub_width=p.roll_width)
    else:
        df = trailing_windows(df, spec, [
            Trailing(out_value, p.roll_width, ("max", "sum", "count", "std"), "_roll"),
            Trailing("_cross", p.roll_width, ("sum", "count"), "_cr"),
        ])
        df = trailing_windows(df, spec, [Trailing(out_value, p.label_width, ("max", "count"), "_lab")])
    v = F.col(out_value)
    first = v - F.col("_lag_d")
    df = df.select(
        "*",
        F.when(lead_rows("_lab_count", spec, p.label_width) >= p.label_min,
               lead_rows("_lab_max", spec, p.label_width)).alias(p.label_name),
    )
    df = df.select(
        "*",
        guarded("_roll_count", p.roll_min, F.col("_roll_max")).alias(p.roll_max),
        guarded("_roll_count", p.roll_min, F.col("_roll_std")).alias(p.roll_std),
        guarded("_roll_count", p.roll_min, F.col("_roll_sum") / F.col("_roll_count")).alias(p.roll_mean),
        first.alias(p.deriv_1),
        (first - (F.col("_lag_d") - F.col("_lag_2d"))).alias(p.deriv_2),
        guarded("_cr_count", p.roll_min, F.col("_cr_sum")).cast("long").alias(p.crossings),
    )
    helpers = [c for c in df.columns if c.startswith(("_roll_", "_cr_", "_lab_"))]
    return df.drop(*helpers, "_lag_d", "_lag_2d", "_cross")


def feature_columns(spec: SeriesSpec, params: FeatureParams = MINUTE_FEATURES,
                    value: str = "xrsb_flux") -> list[str]:
    return [*spec.key_cols, spec.time, value, params.label_name, *params.feature_names]


def feature_set(series: DataFrame, spec: SeriesSpec = SeriesSpec(),
                params: FeatureParams = MINUTE_FEATURES, value: str = "x",
                masked: str | None = "masked", fill: bool = True,
                block_rows: int = DEFAULT_BLOCK_ROWS,
                bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Label and features for every row of a series (one row per key and time).

    ``series`` holds the key columns, the time, ``value`` and optionally ``masked``.
    Results do not depend on ``block_rows``; it only bounds the rows a task holds.
    """
    back = params.back
    fwd = params.fwd
    prepared = prepared_series(series, spec, back, fwd, block_rows, bucket_micros)
    out = add_features(prepared, spec, params, value=value, masked=masked, fill=fill)
    return owned_rows(out).select(*feature_columns(spec, params))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column: no null anywhere and no NaN in a double."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    cond = None
    for c in df.columns:
        ok = F.col(c).isNotNull()
        if c in doubles:
            ok = ok & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.filter(cond) if cond is not None else df
