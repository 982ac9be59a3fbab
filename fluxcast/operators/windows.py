"""Row-counting window operators over halo-blocked series (see ``series``).

Spark evaluates a bounded sliding frame by re-aggregating it for every row, which costs
rows × width. The trailing windows here use running frames instead (van Herk / Gil-Werman):
the row index is cut into sub-blocks of width ``n``; a forward running aggregate (prefix),
a backward one (suffix) and the whole-sub-block total are computed per sub-block, and the
trailing window of width ``m·n`` ending at row ``i`` is

    prefix[i] ⊕ total[i-n] ⊕ … ⊕ total[i-(m-1)n]                 when i mod n = n-1
    suffix[i-mn+1] ⊕ total[i-n] ⊕ … ⊕ total[i-(m-1)n] ⊕ prefix[i]  otherwise

Every part is an O(1)-per-row running frame or a fixed-offset ``lag``, so the cost is linear
in the rows whatever the width. Deviations merge (count, mean, M2) of the parts (Chan,
Golub and LeVeque), which stays accurate when a quiet stretch follows a large spike.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.operators.series import IDX, PART, SeriesSpec, block_window

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


@dataclass(frozen=True)
class Trailing:
    """A trailing window request: statistics of ``value`` over the last ``width`` rows,
    current row included. ``kinds`` is a subset of max, sum, count, std. Outputs are named
    ``{name}_{kind}`` (``std`` is the sample deviation)."""

    value: str
    width: int
    kinds: tuple[str, ...]
    name: str


_BASE = {
    "max": ("max",),
    "sum": ("sum",),
    "count": ("count",),
    "std": ("count", "mean", "var"),
}


def _running(agg: str, c: Column) -> Column:
    if agg == "max":
        return F.max(c)
    if agg == "sum":
        return F.sum(c)
    if agg == "count":
        return F.count(c)
    if agg == "mean":
        return F.avg(c)
    if agg == "var":
        return F.var_pop(c)
    raise ValueError(agg)


def _merge_moments(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]):
    na, ma, qa = a
    nb, mb, qb = b
    na = F.coalesce(na, F.lit(0)).cast("double")
    nb = F.coalesce(nb, F.lit(0)).cast("double")
    n = na + nb
    delta = mb - ma
    mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + delta * nb / n)
    m2 = F.when(na == 0, qb).when(nb == 0, qa).otherwise(qa + qb + delta * delta * na * nb / n)
    return n, mean, m2


def trailing_windows(df: DataFrame, spec: SeriesSpec, requests: Sequence[Trailing],
                     sub_width: int | None = None) -> DataFrame:
    """Add trailing-window statistics for every request; widths must be multiples of
    ``sub_width`` (default: the smallest width). Requires ``_idx`` and ``_part``."""
    if not requests:
        return df
    n = sub_width or min(r.width for r in requests)
    for r in requests:
        if r.width % n:
            raise ValueError(f"width {r.width} is not a multiple of the sub-block width {n}")
    sub = f"_sub{n}"
    df = df.withColumn(sub, F.floor(F.col(IDX) / F.lit(n)).cast("long"))
    part_keys = [*spec.key_cols, PART, sub]
    asc = Window.partitionBy(*part_keys).orderBy(IDX)
    w_pre = asc.rowsBetween(_UNB, Window.currentRow)
    w_all = asc.rowsBetween(_UNB, _UNF)
    w_suf = Window.partitionBy(*part_keys).orderBy(F.col(IDX).desc()).rowsBetween(_UNB, Window.currentRow)
    wb = block_window(spec)

    # Base aggregates needed per value column, and whether whole-sub-block totals are needed.
    needed: dict[tuple[str, str], bool] = {}
    for r in requests:
        for kind in r.kinds:
            for agg in _BASE[kind]:
                key = (r.value, agg)
                needed[key] = needed.get(key, False) or r.width > n

    def nm(part: str, value: str, agg: str) -> str:
        return f"_{part}_{value}_{agg}"

    pre_cols, suf_cols = [], []
    for (value, agg), totals in needed.items():
        c = F.col(value)
        pre_cols.append(_running(agg, c).over(w_pre).alias(nm("p", value, agg)))
        if totals:
            pre_cols.append(_running(agg, c).over(w_all).alias(nm("t", value, agg)))
        suf_cols.append(_running(agg, c).over(w_suf).alias(nm("s", value, agg)))
    df = df.select("*", *pre_cols).select("*", *suf_cols)

    lag_cols, made = [], set()
    for r in requests:
        m = r.width // n
        for kind in r.kinds:
            for agg in _BASE[kind]:
                s_name = nm(f"s{r.width - 1}", r.value, agg)
                if s_name not in made:
                    made.add(s_name)
                    lag_cols.append(F.lag(nm("s", r.value, agg), r.width - 1).over(wb).alias(s_name))
                for j in range(1, m):
                    t_name = nm(f"t{j * n}", r.value, agg)
                    if t_name not in made:
                        made.add(t_name)
                        lag_cols.append(F.lag(nm("t", r.value, agg), j * n).over(wb).alias(t_name))
    df = df.select("*", *lag_cols)

    aligned = (F.col(IDX) % F.lit(n)) == F.lit(n - 1)
    outputs = []
    for r in requests:
        m = r.width // n

        def parts(agg: str, _r=r, _m=m):
            totals = [F.col(nm(f"t{j * n}", _r.value, agg)) for j in range(1, _m)]
            pre = F.col(nm("p", _r.value, agg))
            suf = F.col(nm(f"s{_r.width - 1}", _r.value, agg))
            return [pre, *totals], [suf, *totals, pre]

        for kind in r.kinds:
            out = f"{r.name}_{kind}"
            if kind == "max":
                a, g = parts("max")
                outputs.append(F.when(aligned, F.greatest(*a) if len(a) > 1 else a[0])
                               .otherwise(F.greatest(*g)).alias(out))
            elif kind in ("sum", "count"):
                a, g = parts(kind)

                def total(cols):
                    acc = F.coalesce(cols[0], F.lit(0))
                    for c in cols[1:]:
                        acc = acc + F.coalesce(c, F.lit(0))
                    return acc

                res = F.when(aligned, total(a)).otherwise(total(g))
                outputs.append((res.cast("long") if kind == "count" else res).alias(out))
            elif kind == "std":
                cnt_a, cnt_g = parts("count")
                mean_a, mean_g = parts("mean")
                var_a, var_g = parts("var")

                def fold(cnts, means, vars_):
                    acc = (cnts[0], means[0], vars_[0] * cnts[0])
                    for c, mu, v in zip(cnts[1:], means[1:], vars_[1:]):
                        acc = _merge_moments(acc, (c, mu, v * c))
                    return acc

                na, _, qa = fold(cnt_a, mean_a, var_a)
                ng, _, qg = fold(cnt_g, mean_g, var_g)
                n_all = F.when(aligned, na).otherwise(ng)
                m2 = F.when(aligned, qa).otherwise(qg)
                std = F.when(n_all > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n_all - 1)))
                outputs.append(std.alias(out))
            else:
                raise ValueError(kind)
    helpers = [sub, *made]
    helpers += [nm(p, v, a) for (v, a) in needed for p in ("p", "t", "s")]
    df = df.select("*", *outputs)
    return df.drop(*[h for h in helpers if h in df.columns])


def forward_fill(value: str | Column, spec: SeriesSpec, limit: int) -> Column:
    """The last non-null value among the current and ``limit`` previous rows."""
    c = F.col(value) if isinstance(value, str) else value
    if limit <= 0:
        return c
    return F.last(c, ignorenulls=True).over(block_window(spec).rowsBetween(-limit, Window.currentRow))


def lag_rows(value: str | Column, spec: SeriesSpec, n: int) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.lag(c, n).over(block_window(spec))


def lead_rows(value: str | Column, spec: SeriesSpec, n: int) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.lead(c, n).over(block_window(spec))


def upward_crossing(value: str | Column, previous: str | Column, threshold: float) -> Column:
    """(x ≥ t) AND (previous < t) under SQL three-valued logic; never coalesced."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(previous) if isinstance(previous, str) else previous
    return (v >= F.lit(threshold)) & (p < F.lit(threshold))


def guarded(count_col: str, min_count: int, value: Column) -> Column:
    """``value`` only where the window holds at least ``min_count`` non-null inputs."""
    return F.when(F.col(count_col) >= F.lit(min_count), value)
