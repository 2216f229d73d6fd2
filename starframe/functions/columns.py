"""Column expressions shared by the operators.

Everything here builds native Spark ``Column`` expressions, so the work
stays inside whole-stage code generation; nothing runs row by row in Python.
Spark runs with ANSI semantics, where ``NaN >= 1`` is true and a division by
zero raises, so measurements pass through :func:`nan_to_null` and divisions
go through :func:`safe_div`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starframe import params


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, to: str) -> Column:
    """Cast that yields null instead of failing on an unparsable value."""
    return col(c).try_cast(to)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite(c: str | Column) -> Column:
    """True when the value is a number that is neither NaN nor infinite."""
    c = col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is zero or null (no ANSI error)."""
    return F.try_divide(col(num), col(den))


def norm3(a: str | Column, b: str | Column, c: str | Column) -> Column:
    a, b, c = col(a), col(b), col(c)
    return F.sqrt(a * a + b * b + c * c)


def dot3(u: Sequence[Column], v: Sequence[Column]) -> Column:
    return u[0] * v[0] + u[1] * v[1] + u[2] * v[2]


def cross3(u: Sequence[Column], v: Sequence[Column]) -> tuple[Column, Column, Column]:
    return (
        u[1] * v[2] - u[2] * v[1],
        u[2] * v[0] - u[0] * v[2],
        u[0] * v[1] - u[1] * v[0],
    )


def on_grid(t: str | Column, step: float | None, tol: float = 1e-9) -> Column:
    """True when t/step lies within ``tol`` of an integer; always true without a step."""
    if step is None or step <= 0:
        return F.lit(True)
    q = col(t) / F.lit(float(step))
    return F.abs(q - F.round(q)) <= F.lit(tol)


# --- stellar-type labels -------------------------------------------------

_KW_MAP_SQL = "map(" + ", ".join(f"{kw}, '{name}'" for kw, name in params.STELLAR_TYPES.items()) + ")"


def _kw_map() -> Column:
    """The code-to-label map as one literal expression."""
    return F.expr(_KW_MAP_SQL)


def kw_label(kw: str | Column) -> Column:
    """Short label such as 'BH'; null for an unknown code."""
    return F.try_element_at(_kw_map(), col(kw))


def kw_label_verbose(kw: str | Column) -> Column:
    """Code padded to width two, a colon and the label, such as '14:BH' or ' 1:MS'."""
    kw = col(kw)
    label = kw_label(kw)
    return F.when(label.isNotNull(), F.format_string("%2d:%s", kw, label))


def pair_label(kw_a: str | Column, kw_b: str | Column) -> Column:
    """Pair label with the larger code first, such as 'BH-MS'; null if either is unknown."""
    hi = F.greatest(col(kw_a), col(kw_b))
    lo = F.least(col(kw_a), col(kw_b))
    return F.concat(kw_label(hi), F.lit("-"), kw_label(lo))


def is_compact(kw: str | Column) -> Column:
    return col(kw).isin(*params.COMPACT_KW)


# --- pair identity -------------------------------------------------------


def pair_lo(a: str | Column = "name1", b: str | Column = "name2") -> Column:
    return F.least(col(a), col(b))


def pair_hi(a: str | Column = "name1", b: str | Column = "name2") -> Column:
    return F.greatest(col(a), col(b))


def pair_key(lo: str | Column = "lo_name", hi: str | Column = "hi_name") -> Column:
    """The unordered pair as the string 'lo-hi'."""
    return F.concat(col(lo).cast("string"), F.lit("-"), col(hi).cast("string"))


# --- orbital physics -----------------------------------------------------


def tau_gw_myr(
    a_au: str | Column,
    ecc: str | Column,
    m1: str | Column,
    m2: str | Column,
    cap: float | None = params.GW_TAU_CAP_MYR,
) -> Column:
    """Gravitational-wave decay timescale in Myr, capped.

    tau = 5 c^5 a^4 / (64 G^3 mu M^2) * (1 - e^2)^3.5 / (1 + 73 e^2/24 + 37 e^4/96),
    null when an input is null or NaN, when e >= 1 or a <= 0, or when the
    masses give no reduced mass.
    """
    a, e, ma, mb = (nan_to_null(x) for x in (a_au, ecc, m1, m2))
    m_tot = ma + mb
    mu = safe_div(ma * mb, m_tot)
    e2 = e * e
    enhancement = F.pow(1.0 - e2, 3.5) / (1.0 + 73.0 / 24.0 * e2 + 37.0 / 96.0 * e2 * e2)
    tau = safe_div(F.lit(params.GW_TAU_PREFACTOR) * F.pow(a, 4), mu * m_tot * m_tot) * enhancement
    ok = a.isNotNull() & e.isNotNull() & (e < 1.0) & (a > 0.0)
    tau = nan_to_null(tau)
    if cap is not None:
        tau = F.least(tau, F.lit(cap))
    return F.when(ok & tau.isNotNull(), tau)


def binding_energy_nb(
    m1: str | Column, m2: str | Column, a_au: str | Column, zmbar: str | Column, rbar: str | Column
) -> Column:
    """Binding energy per unit mass in N-body units: m1' m2' / (2 a') / (m1' + m2')."""
    m1n = safe_div(nan_to_null(m1), col(zmbar))
    m2n = safe_div(nan_to_null(m2), col(zmbar))
    a_n = safe_div(nan_to_null(a_au) / F.lit(params.AU_PER_PC), col(rbar))
    return nan_to_null(safe_div(safe_div(m1n * m2n, 2.0 * a_n), m1n + m2n))


def decode_bytes_columns(df):
    """Every binary (bytes) column decoded as UTF-8 text with surrounding white space trimmed."""
    from pyspark.sql import types as T

    return df.withColumns(
        {
            f.name: F.trim(F.decode(F.col(f.name), "UTF-8"))
            for f in df.schema.fields
            if isinstance(f.dataType, T.BinaryType)
        }
    )
