"""Column expressions shared by the jobs: units, quality bits, calendar parts, thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored flux is W/m² times this factor, which puts the C, M and X classes at 1, 10 and 100.
FLUX_SCALE = 1_000_000.0
C_CLASS = 1.0
M_CLASS = 10.0
X_CLASS = 100.0

# Bit values that mark a bad reading: 1 and 2 of the quality flag, 1 and 16 of the
# electron-correction flag.
XRSB_BAD_BITS = 3
ELECTRON_BAD_BITS = 17
# Bit value of the quality flag that the audit treats as acceptable despite other bits.
XRSB_OK_BIT = 4

# Energy bands of the live feed; the long-wavelength band is the one that is modelled.
LONG_BAND = "0.1-0.8nm"
SHORT_BAND = "0.05-0.4nm"
BANDS = (SHORT_BAND, LONG_BAND)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN fill values become null, so that comparisons and aggregates skip them."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def unit_scale(c: str | Column, factor: float = FLUX_SCALE) -> Column:
    """W/m² to the stored unit. Null stays null and NaN stays NaN."""
    return col_(c).cast("double") * F.lit(factor)


def quality_masked(xrsb_flag: str | Column = "xrsb_flag",
                   electron_flag: str | Column = "electron_correction_flag") -> Column:
    """True when either flag marks the reading bad; a null flag marks nothing."""
    bad_q = F.coalesce(col_(xrsb_flag).bitwiseAND(XRSB_BAD_BITS) != 0, F.lit(False))
    bad_e = F.coalesce(col_(electron_flag).bitwiseAND(ELECTRON_BAD_BITS) != 0, F.lit(False))
    return bad_q | bad_e


def mask_value(value: str | Column, masked: Column) -> Column:
    """Null the value of a masked row, keeping the row."""
    return F.when(masked, F.lit(None).cast("double")).otherwise(col_(value))


def calendar_parts(time: str | Column = "time") -> dict[str, Column]:
    """UTC year and month, the partition columns of the offline store (session clock is UTC)."""
    t = col_(time)
    return {"year": F.year(t).cast("int"), "month": F.month(t).cast("int")}


def at_least(c: str | Column, threshold: float) -> Column:
    """Inclusive threshold test; the M and X classes nest because X's threshold is higher."""
    return col_(c) >= F.lit(threshold)


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in (possibly fractional) minutes."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(60_000_000.0)


def floor_minute(ts: Column) -> Column:
    """Set seconds and smaller units to zero."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000))


def sci2(c: str | Column) -> Column:
    """C-style ``%.2e``: two decimals and a signed exponent of at least two digits.

    C rounds the exact binary value; Java rounds the shortest decimal text up at a tie. The two
    differ only where that text has exactly one more digit, a 5. There, the sign of
    ``x * 10^k - digits`` decides, with the product's rounding error added back.
    """
    x = F.abs(col_(c).cast("double"))
    longer = F.format_string("%.3e", x)
    exponent = F.substring_index(longer, "e", -1).cast("int")
    digits = F.translate(F.substring_index(longer, "e", 1), ".", "").cast("double")
    tie = (digits % 10 == 5) & (longer.cast("double") == x) & exponent.between(-19, 3)
    scale = F.pow(F.lit(10.0), (3 - exponent).cast("double"))
    split = lambda v: v * 134217729.0 - (v * 134217729.0 - v)
    product = x * scale
    error = ((split(x) * split(scale) - product) + split(x) * (scale - split(scale)) + (x - split(x)) * split(scale)) \
        + (x - split(x)) * (scale - split(scale))
    side = (product - digits) + error
    down = tie & ((side < 0) | ((side == 0) & (F.floor(digits / 10) % 2 == 0)))
    cut = F.concat(F.when(col_(c) < 0, "-").otherwise(""), F.substring(longer, 1, 4), F.lit("e"), F.substring_index(longer, "e", -1))
    return F.when(down, cut).otherwise(F.format_string("%.2e", col_(c)))
