"""Reference SQL for the snapshot, population, history and geometry queries.

Each constant states, naively and over the raw tables registered as views
(``snap_files``, ``snap_scalars``, ``snap_singles``, ``snap_binaries``,
``log_lines``, ``scan_manifest``, ``gw_catalog``), what the matching
DataFrame operator returns with its default parameters. The tests run these
in DuckDB and compare. They are written the plain way on purpose -- a
distance join for triples, a rank cut-off per fraction for profiles -- so
they check the distributed rewrites rather than repeat them.
"""

from __future__ import annotations

from starframe import params

_KW_CASE = "CASE {c} " + " ".join(f"WHEN {kw} THEN '{name}'" for kw, name in params.STELLAR_TYPES.items()) + " END"


def kw_label_sql(c: str) -> str:
    return _KW_CASE.format(c=c)


def pair_label_sql(a: str, b: str) -> str:
    return f"({kw_label_sql(f'greatest({a}, {b})')} || '-' || {kw_label_sql(f'least({a}, {b})')})"


def _nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END)"


# Kept files, winning headers and the star and binary rows in use.
IN_USE_SQL = rf"""
WITH kept_files AS (
  SELECT sim, path, mtime, file_time,
         row_number() OVER (PARTITION BY sim ORDER BY file_time, path) AS file_ordinal
  FROM (
    SELECT sim, path, mtime, listed_at,
           TRY_CAST(regexp_extract(path, 'snap\.40_([^/]+)\.h5part$', 1) AS DOUBLE) AS file_time
    FROM snap_files
  ) f
  WHERE file_time IS NOT NULL
    AND epoch_us(listed_at) - epoch_us(mtime) >= 86400000000
    AND NOT contains(lower(string_split(path, '/')[-2]), 'bad')
    AND abs(file_time - round(file_time)) <= 1e-9
),
header_rows AS (
  SELECT s.* FROM snap_scalars s
  WHERE EXISTS (SELECT 1 FROM kept_files k WHERE k.sim = s.sim AND k.path = s.source_path)
),
headers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sim, ttot ORDER BY file_time DESC, source_path DESC, step) AS rn
    FROM header_rows WHERE abs(ttot - round(ttot)) <= 1e-9
  ) h WHERE rn = 1
),
headers_e AS (
  SELECT *, ttot * tscale AS time_myr, 3e5 / NULLIF(vstar, 0) AS clight,
         rdens1 * rbar AS rdens_pc1, rdens2 * rbar AS rdens_pc2, rdens3 * rbar AS rdens_pc3,
         rc * rbar AS rc_pc, coalesce(n_single + 2 * n_binary = n, false) AS counts_match
  FROM headers
),
decks AS (
  SELECT sim, min(path) AS path FROM log_lines WHERE path LIKE '%.inp.init' GROUP BY sim
),
n0 AS (
  SELECT l.sim,
         arg_min(TRY_CAST(regexp_extract(l.line, '(?i)(^|[^A-Za-z0-9_])N\s*=\s*([^,\s/]+)', 2) AS DOUBLE), l.line_no) AS n0
  FROM log_lines l JOIN decks d ON l.sim = d.sim AND l.path = d.path
  WHERE regexp_matches(l.line, '(?i)(^|[^A-Za-z0-9_])N\s*=\s*([^,\s/]+)')
  GROUP BY l.sim
),
stars AS (
  SELECT s.*, h.time_myr, h.t_over_tcr0, h.rdens_pc1, h.rdens_pc2, h.rdens_pc3, h.rc_pc,
         h.rg1, h.rg2, h.rg3, h.vg1, h.vg2, h.vg3
  FROM snap_singles s JOIN headers_e h
    ON s.sim = h.sim AND s.source_path = h.source_path AND s.step = h.step
),
stars_e AS (
  SELECT *, sqrt(x_pc * x_pc + y_pc * y_pc + z_pc * z_pc) AS r_pc,
         sqrt(v1 * v1 + v2 * v2 + v3 * v3) AS speed_kms
  FROM (SELECT s.*, x1 - rdens_pc1 AS x_pc, x2 - rdens_pc2 AS y_pc, x3 - rdens_pc3 AS z_pc,
               n0.n0 FROM stars s LEFT JOIN n0 ON s.sim = n0.sim) t
),
binaries AS (
  SELECT b.*, h.time_myr, h.zmbar, h.rbar, h.rdens_pc1, h.rdens_pc2, h.rdens_pc3
  FROM snap_binaries b JOIN headers_e h
    ON b.sim = h.sim AND b.source_path = h.source_path AND b.step = h.step
),
binaries_e AS (
  SELECT *, least(name1, name2) AS lo_name, greatest(name1, name2) AS hi_name,
         least(name1, name2)::VARCHAR || '-' || greatest(name1, name2)::VARCHAR AS pair_key,
         greatest(m1, m2) AS primary_mass, least(m1, m2) AS secondary_mass, m1 + m2 AS total_mass,
         least(m1, m2) / NULLIF(greatest(m1, m2), 0) AS mass_ratio,
         greatest(kw1, kw2) AS primary_kw, least(kw1, kw2) AS secondary_kw,
         {pair_label_sql('kw1', 'kw2')} AS stellar_type,
         {_nn('a_au')} * (1 - {_nn('ecc')}) AS peri_au,
         {_nn('radius1')} + {_nn('radius2')} AS radius_sum_rsun,
         ({_nn('radius1')} + {_nn('radius2')}) * {params.AU_PER_RSUN!r} AS radius_sum_au,
         (m1 / zmbar) * (m2 / zmbar) / NULLIF(2 * ({_nn('a_au')} / {params.AU_PER_PC!r} / rbar), 0)
           / NULLIF(m1 / zmbar + m2 / zmbar, 0) AS ebind_nb,
         CASE WHEN {_nn('a_au')} > 0 AND {_nn('ecc')} < 1 THEN least(
           {params.GW_TAU_PREFACTOR!r} * pow(a_au, 4) / NULLIF((m1 * m2 / NULLIF(m1 + m2, 0)) * (m1 + m2) * (m1 + m2), 0)
           * pow(1 - ecc * ecc, 3.5) / (1 + 73.0 / 24 * ecc * ecc + 37.0 / 96 * ecc * ecc * ecc * ecc),
           {params.GW_TAU_CAP_MYR!r}) END AS tau_gw_myr,
         sqrt(power(cm_x1 - rdens_pc1, 2) + power(cm_x2 - rdens_pc2, 2) + power(cm_x3 - rdens_pc3, 2)) AS r_pc,
         cm_x1 - rdens_pc1 AS x_pc
  FROM binaries
)
"""


def in_use(body: str) -> str:
    return IN_USE_SQL + body


SNAPSHOT_CATALOG_SQL = in_use("SELECT sim, path, file_time, mtime, file_ordinal FROM kept_files")

SNAPSHOT_HEADER_ENRICHMENT_SQL = in_use(
    """SELECT sim, ttot, source_path, step, time_myr, clight, rdens_pc1, rdens_pc2, rdens_pc3, rc_pc,
       rbar, vstar, zmbar, tscale, t_over_tcr0, counts_match FROM headers_e"""
)

TIME_GRID_SAMPLING_SQL = in_use(
    """SELECT sim, ttot, count(DISTINCT (source_path, step)) AS n_sources
    FROM header_rows WHERE abs(ttot - round(ttot)) <= 1e-9 GROUP BY sim, ttot"""
)

MISSING_SNAPSHOT_REPORT_SQL = in_use(
    """, times AS (SELECT DISTINCT sim, file_time FROM kept_files),
    pairs AS (
      SELECT sim, file_time AS prev_time, lead(file_time) OVER (PARTITION BY sim ORDER BY file_time) AS next_time
      FROM times
    ),
    gaps AS (
      SELECT *, CAST(round((next_time - prev_time) / 1.0) AS BIGINT) - 1 AS n_missing FROM pairs
      WHERE next_time IS NOT NULL AND abs((next_time - prev_time) - 1.0) > 0.1
    )
    SELECT sim, prev_time, next_time, k::INT AS k, prev_time + k * 1.0 AS missing_time
    FROM gaps, range(1, n_missing + 1) r(k) WHERE n_missing >= 1"""
)

STAR_ENRICHMENT_SQL = in_use(
    f"""SELECT sim, ttot, name, kw, mass, time_myr,
       t_over_tcr0 / NULLIF(0.1 * n0 / NULLIF(ln(CASE WHEN 0.4 * n0 > 0 THEN 0.4 * n0 END), 0), 0) AS t_over_trh0,
       x_pc, y_pc, z_pc, r_pc, speed_kms,
       printf('%2d:%s', kw, {kw_label_sql('kw')}) AS stellar_type,
       coalesce(kw = 14 AND mass BETWEEN 100 AND 1e5, false) AS is_imbh,
       coalesce(kw = 13, false) AS is_ns,
       coalesce(r_pc > 20 AND speed_kms > 50, false) AS is_fast_halo,
       coalesce(kw = 14 AND mass BETWEEN 100 AND 1e5, false) OR coalesce(kw = 13, false)
         OR coalesce(r_pc > 20 AND speed_kms > 50, false) AS is_notable
    FROM stars_e"""
)

REMNANT_DISPLAY_VALUES_SQL = in_use(
    """SELECT sim, ttot, name, kw, lum, teff,
       CASE WHEN kw IN (13, 14) THEN 1.2 * 1.08e-5 ELSE lum END AS lum_display,
       CASE WHEN kw IN (13, 14) THEN CASE WHEN teff IS NOT NULL THEN least(greatest(teff, 1000), 1.05e6) END ELSE teff END AS teff_display
    FROM stars"""
)

BINARY_ENRICHMENT_SQL = in_use(
    """SELECT sim, ttot, name1, name2, lo_name, hi_name, pair_key, primary_mass, secondary_mass, total_mass,
       mass_ratio, primary_kw, secondary_kw, stellar_type, a_au, ecc, peri_au, radius_sum_rsun, radius_sum_au,
       ebind_nb, coalesce(ebind_nb >= 1, false) AS is_hard, tau_gw_myr
    FROM binaries_e"""
)

BULK_VELOCITY_CHECK_SQL = in_use(
    """, b AS (
      SELECT sim, ttot, sum(mass * v1) / NULLIF(sum(mass), 0) AS vbulk1,
             sum(mass * v2) / NULLIF(sum(mass), 0) AS vbulk2, sum(mass * v3) / NULLIF(sum(mass), 0) AS vbulk3
      FROM stars GROUP BY sim, ttot
    )
    SELECT *, sqrt(vbulk1 * vbulk1 + vbulk2 * vbulk2 + vbulk3 * vbulk3) AS vbulk,
           sqrt(vbulk1 * vbulk1 + vbulk2 * vbulk2 + vbulk3 * vbulk3) > 1.0 AS flagged
    FROM b"""
)

SNAPSHOT_SLICE_SQL = in_use(
    """, h AS (SELECT * FROM headers_e WHERE sim = 'n1k_sb20_r00' AND ttot = 40.0),
    r AS (
      SELECT 'single' AS kind, name AS name1, NULL::BIGINT AS name2 FROM stars WHERE sim = 'n1k_sb20_r00' AND ttot = 40.0
      UNION ALL
      SELECT 'binary', name1, name2 FROM binaries WHERE sim = 'n1k_sb20_r00' AND ttot = 40.0
    )
    SELECT kind, name1, name2,
      (SELECT coalesce(isfinite(n) AND isfinite(n_single) AND isfinite(n_binary) AND isfinite(n_merger), false)
         FROM h) AS header_valid,
      (SELECT coalesce(n_single = (SELECT count(*) FROM r WHERE kind = 'single')
         AND n_binary = (SELECT count(*) FROM r WHERE kind = 'binary'), false) FROM h) AS counts_match
    FROM r WHERE EXISTS (SELECT 1 FROM h)"""
)

# --- profiles ------------------------------------------------------------------

_FRACTIONS = ", ".join(repr(f) for f in params.LAGR_FRACTIONS)
_SHELLS = ", ".join(f"'{s}'" for s in params.SHELL_LABELS)

_PROFILE_BASE = f"""
, bulk AS (
  SELECT sim, ttot, sum(mass * v1) / sum(mass) AS b1, sum(mass * v2) / sum(mass) AS b2,
         sum(mass * v3) / sum(mass) AS b3
  FROM stars_e GROUP BY sim, ttot
),
kin0 AS (
  SELECT s.sim, s.ttot, s.time_myr, s.row_index, s.mass, s.x_pc, s.y_pc, s.z_pc, s.r_pc, s.rc_pc,
         s.v1 - b.b1 AS u1, s.v2 - b.b2 AS u2, s.v3 - b.b3 AS u3
  FROM stars_e s JOIN bulk b ON s.sim = b.sim AND s.ttot = b.ttot
),
kin AS (
  SELECT *, u1 * u1 + u2 * u2 + u3 * u3 AS uu,
         CASE WHEN r_pc > 0 THEN (x_pc * u1 + y_pc * u2 + z_pc * u3) / r_pc ELSE 0 END AS vr,
         CASE WHEN r_pc > 0 THEN sqrt(power(y_pc * u3 - z_pc * u2, 2) + power(z_pc * u1 - x_pc * u3, 2)
                                      + power(x_pc * u2 - y_pc * u1, 2)) / r_pc ELSE 0 END AS vrot,
         row_number() OVER (PARTITION BY sim, ttot ORDER BY r_pc, row_index) AS rk,
         sum(mass) OVER (PARTITION BY sim, ttot ORDER BY r_pc, row_index ROWS UNBOUNDED PRECEDING) AS cum,
         sum(mass) OVER (PARTITION BY sim, ttot) AS tot,
         count(*) OVER (PARTITION BY sim, ttot) AS cnt
  FROM kin0
),
fr AS (SELECT unnest([{_FRACTIONS}]) AS f, unnest([{_SHELLS}]) AS shell),
bounds AS (
  SELECT k.sim, k.ttot, fr.shell, coalesce(min(CASE WHEN k.cum >= fr.f * k.tot THEN k.rk END), max(k.cnt)) AS kmax
  FROM kin k CROSS JOIN fr GROUP BY k.sim, k.ttot, fr.shell
),
regions AS (
  SELECT b.shell, k.* FROM bounds b JOIN kin k ON k.sim = b.sim AND k.ttot = b.ttot AND k.rk <= b.kmax
  UNION ALL
  SELECT '<RC' AS shell, k.* FROM kin k WHERE k.r_pc <= k.rc_pc
),
sums AS (
  SELECT sim, ttot, shell, max(r_pc) AS rlagr, count(*) AS n, sum(mass) AS m,
         sum(mass * u1) / sum(mass) AS vx, sum(mass * u2) / sum(mass) AS vy, sum(mass * u3) / sum(mass) AS vz,
         sum(mass * sqrt(uu)) / sum(mass) AS v, sum(mass * vr) / sum(mass) AS vr,
         sum(mass * sqrt(greatest(uu - vr * vr, 0))) / sum(mass) AS vt, sum(mass * vrot) / sum(mass) AS vrot,
         sum(mass * uu) / sum(mass) AS muu, sum(mass * vr * vr) / sum(mass) AS mvr2
  FROM regions GROUP BY sim, ttot, shell
),
grid AS (
  SELECT DISTINCT k.sim, k.ttot, k.time_myr, s.shell
  FROM kin k CROSS JOIN (SELECT shell FROM fr UNION ALL SELECT '<RC') s
)
"""

CURRENT_MASS_LAGRANGIAN_PROFILE_SQL = in_use(
    _PROFILE_BASE
    + """SELECT g.sim, g.ttot, g.time_myr, g.shell, s.rlagr, coalesce(s.n, 0) AS nshell, s.m / s.n AS avmass,
       s.vx, s.vy, s.vz, s.v, s.vr, s.vt, s.vrot,
       greatest(s.muu - (s.vx * s.vx + s.vy * s.vy + s.vz * s.vz), 0) AS sigma2,
       greatest(s.mvr2 - s.vr * s.vr, 0) AS sigma_r2,
       greatest(greatest(s.muu - (s.vx * s.vx + s.vy * s.vy + s.vz * s.vz), 0) - greatest(s.mvr2 - s.vr * s.vr, 0), 0) AS sigma_t2
    FROM grid g LEFT JOIN sums s ON g.sim = s.sim AND g.ttot = s.ttot AND g.shell = s.shell"""
)

CORE_REGION_STATISTICS_SQL = in_use(
    _PROFILE_BASE.replace("WHERE k.r_pc <= k.rc_pc", "WHERE k.r_pc <= 1.0")
    + """SELECT g.sim, g.ttot, s.rlagr, coalesce(s.n, 0) AS nshell, s.m / s.n AS avmass,
       s.vx, s.vy, s.vz, s.v, s.vr, s.vt, s.vrot,
       greatest(s.muu - (s.vx * s.vx + s.vy * s.vy + s.vz * s.vz), 0) AS sigma2,
       greatest(s.mvr2 - s.vr * s.vr, 0) AS sigma_r2,
       greatest(greatest(s.muu - (s.vx * s.vx + s.vy * s.vy + s.vz * s.vz), 0) - greatest(s.mvr2 - s.vr * s.vr, 0), 0) AS sigma_t2
    FROM (SELECT DISTINCT sim, ttot FROM kin) g LEFT JOIN sums s ON g.sim = s.sim AND g.ttot = s.ttot AND s.shell = '<RC'"""
)

# --- populations -----------------------------------------------------------------

_CATEGORIES = """
, hits AS (
  SELECT sim, ttot, time_myr, row_index, c.category, least(name1, name2) AS lo_name, greatest(name1, name2) AS hi_name, kw1, kw2
  FROM binaries, (
    SELECT 'gw_source' AS category UNION ALL SELECT 'pulsar' UNION ALL SELECT 'xray_binary'
  ) c
  WHERE (c.category = 'gw_source' AND ((kw1 = 14 AND kw2 IN (13, 14)) OR (kw1 = 13 AND kw2 = 14)))
     OR (c.category = 'pulsar' AND (kw1 = 13 OR kw2 = 13) AND kw1 <> 14 AND kw2 <> 14)
     OR (c.category = 'xray_binary' AND (kw1 BETWEEN 10 AND 14) <> (kw2 BETWEEN 10 AND 14))
)
"""

BINARIES_WITH_STELLAR_TYPE_SQL = in_use(
    "SELECT sim, ttot, time_myr, name1, name2, kw1, kw2, m1, m2, a_au, ecc FROM binaries WHERE kw1 = 14 OR kw2 = 14"
)

_PRIMORDIAL = """
, first_file AS (SELECT sim, arg_min(path, (file_time, path)) AS path FROM kept_files GROUP BY sim),
primordial AS (
  SELECT DISTINCT b.sim, least(name1, name2) AS lo_name, greatest(name1, name2) AS hi_name
  FROM snap_binaries b JOIN first_file f ON b.sim = f.sim AND b.source_path = f.path
  WHERE b.ttot = 0.0 AND abs(name1 - name2) = 1
)
"""

PRIMORDIAL_BINARIES_SQL = in_use(
    _PRIMORDIAL
    + "SELECT sim, lo_name, hi_name, lo_name::VARCHAR || '-' || hi_name::VARCHAR AS pair_key, true AS is_primordial FROM primordial"
)

B_TYPE_BINARIES_SQL = in_use(
    _PRIMORDIAL
    + """, flagged AS (
      SELECT *, coalesce(kw1 = 1 AND teff1 BETWEEN 10500 AND 31500 AND m1 BETWEEN 2.75 AND 17.7, false) AS b_member1,
             coalesce(kw2 = 1 AND teff2 BETWEEN 10500 AND 31500 AND m2 BETWEEN 2.75 AND 17.7, false) AS b_member2
      FROM binaries
    )
    SELECT f.sim, f.ttot, f.name1, f.name2,
           least(name1, name2)::VARCHAR || '-' || greatest(name1, name2)::VARCHAR AS pair_key,
           b_member1, b_member2, b_member1::INT + b_member2::INT AS n_b_members, p.sim IS NOT NULL AS is_primordial
    FROM flagged f LEFT JOIN primordial p
      ON f.sim = p.sim AND least(f.name1, f.name2) = p.lo_name AND greatest(f.name1, f.name2) = p.hi_name
    WHERE b_member1 OR b_member2"""
)

COMPACT_BINARY_HITS_SQL = in_use(_CATEGORIES + "SELECT sim, ttot, time_myr, category, lo_name, hi_name, kw1, kw2 FROM hits")

COMPACT_BINARY_LIFETIMES_SQL = in_use(
    _CATEGORIES
    + f"""SELECT sim, category, lo_name, hi_name, min(ttot) AS first_ttot, max(ttot) AS last_ttot,
       min(time_myr) AS first_time_myr, max(time_myr) AS last_time_myr,
       arg_min(kw1, (ttot, row_index)) AS first_kw1, arg_min(kw2, (ttot, row_index)) AS first_kw2,
       arg_max(kw1, (ttot, row_index)) AS last_kw1, arg_max(kw2, (ttot, row_index)) AS last_kw2,
       {pair_label_sql('arg_min(kw1, (ttot, row_index))', 'arg_min(kw2, (ttot, row_index))')} AS first_stellar_type,
       {pair_label_sql('arg_max(kw1, (ttot, row_index))', 'arg_max(kw2, (ttot, row_index))')} AS last_stellar_type,
       count(*) AS n_seen
    FROM hits GROUP BY sim, category, lo_name, hi_name"""
)

COMPACT_BINARY_CENSUS_SQL = in_use(
    _CATEGORIES
    + """, scanned AS (
      SELECT sim, count(DISTINCT source_path) AS n_files, count(DISTINCT ttot) AS n_snapshots, max(ttot) AS latest_ttot
      FROM headers GROUP BY sim
    ),
    pairs AS (
      SELECT sim, count(DISTINCT CASE WHEN category = 'gw_source' THEN (lo_name, hi_name) END) AS gw_source,
             count(DISTINCT CASE WHEN category = 'pulsar' THEN (lo_name, hi_name) END) AS pulsar,
             count(DISTINCT CASE WHEN category = 'xray_binary' THEN (lo_name, hi_name) END) AS xray_binary
      FROM hits GROUP BY sim
    )
    SELECT s.sim, coalesce(p.gw_source, 0) AS gw_source, coalesce(p.pulsar, 0) AS pulsar,
           coalesce(p.xray_binary, 0) AS xray_binary, n_files, n_snapshots, latest_ttot
    FROM scanned s LEFT JOIN pairs p ON s.sim = p.sim"""
)

NOTABLE_BINARY_TAGS_SQL = in_use(
    """, t AS (
      SELECT sim, ttot, name1, name2,
        coalesce((kw1 = 14 AND m1 BETWEEN 100 AND 1e5) OR (kw2 = 14 AND m2 BETWEEN 100 AND 1e5), false) AS imbh,
        coalesce(kw1 = 14 AND kw2 = 14 AND least(m1, m2) / NULLIF(greatest(m1, m2), 0) < 0.1, false) AS extreme_q,
        coalesce(kw1 = 14 AND kw2 = 14 AND (CASE WHEN isfinite(ecc) OR isinf(ecc) THEN ecc END) > 0.1, false) AS high_ecc,
        coalesce((kw1 = 14 AND m1 BETWEEN 64 AND 161) OR (kw2 = 14 AND m2 BETWEEN 64 AND 161), false) AS pisn_gap,
        coalesce((kw1 = 14 AND kw2 = 13) OR (kw1 = 13 AND kw2 = 14), false) AS bh_ns,
        coalesce(kw1 = 13 OR kw2 = 13, false) AS any_ns,
        coalesce(cm_kw > 10 AND cm_kw % 2 = 1, false) AS mass_transfer,
        coalesce(cm_kw >= 10 AND cm_kw % 2 = 0, false) AS circularised
      FROM binaries
    )
    SELECT *, imbh OR extreme_q OR high_ecc OR pisn_gap OR bh_ns OR any_ns OR mass_transfer OR circularised AS any_tag
    FROM t"""
)

COMPACT_OBJECT_STARS_SQL = in_use(
    f"SELECT sim, ttot, name, kw, mass, r_pc, {kw_label_sql('kw')} AS compact_class FROM stars_e WHERE kw BETWEEN 10 AND 14"
)

HARD_SOFT_FRACTIONS_SQL = in_use(
    """, c AS (
      SELECT sim, ttot, count(*) AS n_binaries, count(*) FILTER (WHERE coalesce(ebind_nb >= 1, false)) AS n_hard
      FROM binaries_e GROUP BY sim, ttot
    )
    SELECT h.sim, h.ttot, coalesce(n_binaries, 0) AS n_binaries, coalesce(n_hard, 0) AS n_hard,
           coalesce(n_binaries, 0) - coalesce(n_hard, 0) AS n_soft,
           CASE WHEN n_binaries > 0 THEN n_hard / n_binaries ELSE 0.0 END AS hard_fraction,
           CASE WHEN n_binaries > 0 THEN (n_binaries - n_hard) / n_binaries ELSE 0.0 END AS soft_fraction
    FROM headers h LEFT JOIN c ON h.sim = c.sim AND h.ttot = c.ttot"""
)

TYPE_CENSUS_SQL = in_use(
    f"""SELECT sim, ttot, 'star' AS population, {kw_label_sql('kw')} AS label, count(*) AS n
    FROM stars GROUP BY ALL
    UNION ALL
    SELECT sim, ttot, 'compact_binary', {pair_label_sql('kw1', 'kw2')}, count(*)
    FROM binaries WHERE kw1 BETWEEN 10 AND 14 OR kw2 BETWEEN 10 AND 14 GROUP BY ALL"""
)

GW_INSPIRAL_CANDIDATES_SQL = in_use(
    """SELECT sim, lo_name, hi_name, min(tau_gw_myr) AS min_tau_gw_myr, arg_min(ttot, (tau_gw_myr, ttot)) AS ttot_at_min,
       count(*) AS n_rows
    FROM binaries_e
    WHERE ((kw1 = 14 AND kw2 IN (13, 14)) OR (kw1 = 13 AND kw2 = 14)) AND tau_gw_myr IS NOT NULL AND tau_gw_myr < 13800
    GROUP BY sim, lo_name, hi_name"""
)

PRIMORDIAL_SURVIVAL_SQL = in_use(
    _PRIMORDIAL
    + """, np AS (SELECT sim, count(*) AS n_primordial FROM primordial GROUP BY sim),
    nb AS (
      SELECT b.sim, b.ttot, count(DISTINCT (least(name1, name2), greatest(name1, name2))) AS n_bound
      FROM binaries b JOIN primordial p
        ON b.sim = p.sim AND least(b.name1, b.name2) = p.lo_name AND greatest(b.name1, b.name2) = p.hi_name
      GROUP BY b.sim, b.ttot
    )
    SELECT h.sim, h.ttot, coalesce(n_primordial, 0) AS n_primordial, coalesce(n_bound, 0) AS n_bound,
           CASE WHEN n_primordial > 0 THEN coalesce(n_bound, 0) / n_primordial END AS fraction
    FROM headers h LEFT JOIN np ON h.sim = np.sim LEFT JOIN nb ON h.sim = nb.sim AND h.ttot = nb.ttot"""
)

# --- geometry ---------------------------------------------------------------------

_CANDIDATES = f"""
, cand AS (
  SELECT b.sim, b.ttot, b.cm_name, b.name1, b.name2, b.row_index, s.name AS third_name,
         sqrt(power(s.x1 - b.cm_x1, 2) + power(s.x2 - b.cm_x2, 2) + power(s.x3 - b.cm_x3, 2)) AS distance_pc,
         power(s.v1 - b.cm_v1, 2) + power(s.v2 - b.cm_v2, 2) + power(s.v3 - b.cm_v3, 2) AS v2,
         b.m1 + b.m2 AS bin_mass, s.mass AS third_mass, b.a_au, b.ecc, b.kw1, b.kw2, s.kw AS third_kw
  FROM binaries b JOIN stars s ON b.sim = s.sim AND b.ttot = s.ttot
  WHERE isfinite(b.a_au) AND b.a_au > 0 AND s.name <> b.name1 AND s.name <> b.name2
    AND sqrt(power(s.x1 - b.cm_x1, 2) + power(s.x2 - b.cm_x2, 2) + power(s.x3 - b.cm_x3, 2))
        <= 1000 * b.a_au / {params.AU_PER_PC!r}
),
cand_e AS (
  SELECT *, CASE WHEN distance_pc > 0 THEN
              0.5 * (bin_mass * third_mass / (bin_mass + third_mass)) * v2
              - {params.G_PC_KMS2_MSUN!r} * bin_mass * third_mass / distance_pc END AS energy
  FROM cand
)
"""

HIERARCHICAL_TRIPLES_SQL = in_use(
    _CANDIDATES
    + """SELECT sim, ttot, cm_name, name1, name2, third_name, distance_pc, energy, bin_mass, third_mass, a_au, ecc,
       kw1, kw2, third_kw FROM cand_e WHERE distance_pc = 0 OR energy < 0"""
)

HIGHER_ORDER_MULTIPLES_SQL = in_use(
    _CANDIDATES
    + """SELECT sim, ttot, cm_name, name1, name2, count(*) AS n_candidates,
       count(*) FILTER (WHERE distance_pc = 0 OR energy < 0) AS n_bound
    FROM cand_e GROUP BY sim, ttot, cm_name, name1, name2, row_index HAVING count(*) > 1"""
)

BINARY_MEMBER_ORBITS_SQL = in_use(
    """SELECT sim, ttot, name1, name2,
       CASE WHEN m1 + m2 <> 0 THEN -m2 / (m1 + m2) * rel_x1 ELSE 0 END AS pos1_1,
       CASE WHEN m1 + m2 <> 0 THEN -m2 / (m1 + m2) * rel_x2 ELSE 0 END AS pos1_2,
       CASE WHEN m1 + m2 <> 0 THEN -m2 / (m1 + m2) * rel_x3 ELSE 0 END AS pos1_3,
       CASE WHEN m1 + m2 <> 0 THEN m1 / (m1 + m2) * rel_x1 ELSE 0 END AS pos2_1,
       CASE WHEN m1 + m2 <> 0 THEN m1 / (m1 + m2) * rel_x2 ELSE 0 END AS pos2_2,
       CASE WHEN m1 + m2 <> 0 THEN m1 / (m1 + m2) * rel_x3 ELSE 0 END AS pos2_3,
       CASE WHEN m1 + m2 <> 0 THEN (CASE WHEN isfinite(a_au) OR isinf(a_au) THEN a_au END) * m2 / (m1 + m2) ELSE 0 END AS a1_au,
       CASE WHEN m1 + m2 <> 0 THEN (CASE WHEN isfinite(a_au) OR isinf(a_au) THEN a_au END) * m1 / (m1 + m2) ELSE 0 END AS a2_au,
       ecc
    FROM binaries"""
)

ORBITAL_FRAME_POSITIONS_SQL = in_use(
    """, f AS (
      SELECT *, sqrt(rg1 * rg1 + rg2 * rg2 + rg3 * rg3) AS rgn,
             rg2 * vg3 - rg3 * vg2 AS l1, rg3 * vg1 - rg1 * vg3 AS l2, rg1 * vg2 - rg2 * vg1 AS l3
      FROM stars_e
    ),
    g AS (
      SELECT *, sqrt(l1 * l1 + l2 * l2 + l3 * l3) AS ln_ FROM f
    ),
    e AS (
      SELECT *, rg1 / rgn AS r1, rg2 / rgn AS r2, rg3 / rgn AS r3, l1 / ln_ AS n1, l2 / ln_ AS n2, l3 / ln_ AS n3
      FROM g WHERE rgn > 0 AND ln_ > 0 AND isfinite(rgn) AND isfinite(ln_)
    )
    SELECT sim, ttot, name,
           x_pc * r1 + y_pc * r2 + z_pc * r3 AS radial,
           x_pc * (n2 * r3 - n3 * r2) + y_pc * (n3 * r1 - n1 * r3) + z_pc * (n1 * r2 - n2 * r1) AS tangential,
           x_pc * n1 + y_pc * n2 + z_pc * n3 AS normal
    FROM e"""
)

GALACTIC_ORBIT_TRACK_SQL = in_use(
    """SELECT sim, ttot, arg_min(ttot * tscale, (file_time, source_path, step)) AS time_myr,
       arg_min(rg1, (file_time, source_path, step)) AS rg1, arg_min(rg2, (file_time, source_path, step)) AS rg2,
       arg_min(rg3, (file_time, source_path, step)) AS rg3, arg_min(vg1, (file_time, source_path, step)) AS vg1,
       arg_min(vg2, (file_time, source_path, step)) AS vg2, arg_min(vg3, (file_time, source_path, step)) AS vg3,
       arg_min(source_path, (file_time, source_path, step)) AS source_path,
       arg_min(step, (file_time, source_path, step)) AS step, count(*) AS n_copies
    FROM header_rows WHERE abs(ttot - round(ttot)) <= 1e-9 GROUP BY sim, ttot"""
)

# --- distributions ------------------------------------------------------------------

_RANGE_STARS = {
    "r_pc": "r_pc", "mass": "mass", "star_radius": "star_radius", "x_pc": "x_pc", "v1": "v1",
    "teff_display": "CASE WHEN kw IN (13, 14) THEN CASE WHEN teff IS NOT NULL THEN least(greatest(teff, 1000), 1.05e6) END ELSE teff END",
    "lum_display": "CASE WHEN kw IN (13, 14) THEN 1.2 * 1.08e-5 ELSE lum END",
}
_RANGE_BINARIES = {c: c for c in params.BINARY_LIMITS}


def _range_part(table: str, source: str, exprs: dict[str, str], limits: dict[str, tuple[float, float]]) -> str:
    parts = []
    for c, (lo, hi) in limits.items():
        e = f"(CASE WHEN isfinite({exprs[c]}) OR isinf({exprs[c]}) THEN {exprs[c]} END)"
        parts.append(
            f"SELECT sim, ttot, '{table}' AS table_name, '{c}' AS column_name, min({e}) AS min_value, "
            f"max({e}) AS max_value, {float(lo)!r} AS lower, {float(hi)!r} AS upper FROM {source} "
            f"GROUP BY sim, ttot HAVING count({e}) > 0"
        )
    return " UNION ALL ".join(parts)


RANGE_AUDIT_SQL = in_use(
    ", r AS ("
    + _range_part("singles", "stars_e", _RANGE_STARS, params.STAR_LIMITS)
    + " UNION ALL "
    + _range_part("binaries", "binaries_e", _RANGE_BINARIES, params.BINARY_LIMITS)
    + ") SELECT *, min_value < lower AS below, max_value > upper AS above FROM r"
)

LUMINOSITY_NORMALISATION_SQL = in_use(
    """, s AS (
      SELECT sim, ttot, name,
             CASE WHEN (CASE WHEN kw IN (13, 14) THEN 1.2 * 1.08e-5 ELSE lum END) > 0
                  THEN log10(CASE WHEN kw IN (13, 14) THEN 1.2 * 1.08e-5 ELSE lum END) END AS s
      FROM stars
    ),
    e AS (SELECT sim, ttot, min(s) AS lo, max(s) AS hi FROM s GROUP BY sim, ttot)
    SELECT s.sim, s.ttot, s.name,
           CASE WHEN s.s IS NULL THEN NULL WHEN s.s = -10 THEN 1.0
                WHEN e.hi <> e.lo THEN (s.s - e.lo) / (e.hi - e.lo) END AS alpha
    FROM s JOIN e ON s.sim = e.sim AND s.ttot = e.ttot"""
)


def _hist_sql(source: str, presets: dict[str, tuple[str, str, bool, bool]], exprs: dict[str, str]) -> str:
    def axis(c: str, log: bool) -> str:
        v = f"(CASE WHEN isfinite({exprs.get(c, c)}) OR isinf({exprs.get(c, c)}) THEN {exprs.get(c, c)} END)"
        return f"CASE WHEN {v} > 0 THEN log10({v}) END" if log else v

    pts = " UNION ALL ".join(
        f"SELECT sim, ttot, '{name}' AS preset, {axis(x, lx)} AS x, {axis(y, ly)} AS y FROM {source}"
        for name, (x, y, lx, ly) in presets.items()
    )
    return f""", pts AS (SELECT * FROM ({pts}) p WHERE x IS NOT NULL AND y IS NOT NULL),
    ext AS (SELECT sim, ttot, preset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
            FROM pts GROUP BY ALL),
    binned AS (
      SELECT p.sim, p.ttot, p.preset,
        CASE WHEN x_max = x_min THEN 1 ELSE least(greatest(CAST(floor((x - x_min) / ((x_max - x_min) / 100)) AS INT) + 1, 1), 100) END AS ix,
        CASE WHEN y_max = y_min THEN 1 ELSE least(greatest(CAST(floor((y - y_min) / ((y_max - y_min) / 100)) AS INT) + 1, 1), 100) END AS iy
      FROM pts p JOIN ext e ON p.sim = e.sim AND p.ttot = e.ttot AND p.preset = e.preset
    ),
    counts AS (
      SELECT sim, ttot, preset, ix, iy, count(*) AS n FROM binned GROUP BY ALL
      UNION ALL SELECT sim, ttot, preset, ix, NULL, count(*) FROM binned GROUP BY sim, ttot, preset, ix
      UNION ALL SELECT sim, ttot, preset, NULL, iy, count(*) FROM binned GROUP BY sim, ttot, preset, iy
    )
    SELECT c.sim, c.ttot, c.preset, c.ix, c.iy, c.n, x_min, x_max, y_min, y_max
    FROM counts c JOIN ext e ON c.sim = e.sim AND c.ttot = e.ttot AND c.preset = e.preset"""


STAR_DENSITY_HISTOGRAMS_SQL = in_use(
    ", stars_d AS (SELECT *, CASE WHEN kw IN (13, 14) THEN CASE WHEN teff IS NOT NULL THEN least(greatest(teff, 1000), 1.05e6) END ELSE teff END AS teff_display, "
    "CASE WHEN kw IN (13, 14) THEN 1.2 * 1.08e-5 ELSE lum END AS lum_display FROM stars_e)"
    + _hist_sql("stars_d", params.STAR_HIST_PRESETS, {})
)

BINARY_DENSITY_HISTOGRAMS_SQL = in_use(_hist_sql("binaries_e", params.BINARY_HIST_PRESETS, {}))

COMPACT_BINARY_SCATTER_SQL = in_use(
    " UNION ALL ".join(
        f"SELECT sim, ttot, name1, name2, '{name}' AS preset, {x}::DOUBLE AS x, {y}::DOUBLE AS y, stellar_type "
        f"FROM binaries_e WHERE kw1 BETWEEN 10 AND 14 OR kw2 BETWEEN 10 AND 14"
        for name, (x, y) in params.COMPACT_SCATTER_PRESETS.items()
    )
)

# --- histories -------------------------------------------------------------------------

_HISTORY = f"""
, headers_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sim, ttot ORDER BY file_time DESC, source_path DESC, step) AS rn
    FROM header_rows
  ) h WHERE rn = 1
),
hs AS (
  SELECT s.*, h.ttot * h.tscale AS time_myr, h.rdens1 * h.rbar AS c1, h.rdens2 * h.rbar AS c2, h.rdens3 * h.rbar AS c3
  FROM snap_singles s JOIN headers_all h ON s.sim = h.sim AND s.source_path = h.source_path AND s.step = h.step
),
hb AS (
  SELECT b.*, h.ttot * h.tscale AS time_myr
  FROM snap_binaries b JOIN headers_all h ON b.sim = h.sim AND b.source_path = h.source_path AND b.step = h.step
),
members AS (
  SELECT sim, ttot, time_myr, source_path, name1 AS name, 1 AS slot, row_index, name2 AS companion_name, cm_name,
         a_au, ecc, m2 AS partner_mass, kw1 AS kw, m1 AS mass, cm_x1, cm_x2, cm_x3, cm_v1, cm_v2, cm_v3, m1, m2 FROM hb
  UNION ALL
  SELECT sim, ttot, time_myr, source_path, name2, 2, row_index, name1, cm_name,
         a_au, ecc, m1, kw2, m2, cm_x1, cm_x2, cm_x3, cm_v1, cm_v2, cm_v3, m1, m2 FROM hb
),
bbest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sim, name, ttot ORDER BY slot, row_index) AS rn FROM members
  ) m WHERE rn = 1
),
sbest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sim, name, ttot ORDER BY row_index) AS rn FROM hs
  ) s WHERE rn = 1
),
tracked AS (SELECT DISTINCT sim, name FROM hs),
hkeys AS (SELECT sim, name, ttot FROM sbest UNION SELECT sim, name, ttot FROM bbest),
hist AS (
  SELECT k.sim, k.name, k.ttot, coalesce(s.time_myr, b.time_myr) AS time_myr,
         CASE WHEN b.name IS NOT NULL THEN 'binary' ELSE 'single' END AS state,
         coalesce(s.kw, b.kw) AS kw, CASE WHEN s.name IS NOT NULL THEN s.mass ELSE b.mass END AS mass,
         b.companion_name, b.cm_name, b.a_au, b.ecc, b.partner_mass,
         coalesce(s.source_path, b.source_path) AS source_path,
         s.x1, s.x2, s.x3, s.v1, s.v2, s.v3, b.cm_x1, b.cm_x2, b.cm_x3, b.cm_v1, b.cm_v2, b.cm_v3, b.m1, b.m2
  FROM hkeys k JOIN tracked t ON k.sim = t.sim AND k.name = t.name
  LEFT JOIN sbest s ON k.sim = s.sim AND k.name = s.name AND k.ttot = s.ttot
  LEFT JOIN bbest b ON k.sim = b.sim AND k.name = b.name AND k.ttot = b.ttot
)
"""


def history(body: str) -> str:
    return IN_USE_SQL + _HISTORY + body


PARTICLE_HISTORIES_SQL = history(
    "SELECT sim, name, ttot, time_myr, state, kw, mass, companion_name, cm_name, a_au, ecc, partner_mass FROM hist"
)

PARTICLE_SUMMARY_SQL = history(
    """, firsts AS (SELECT sim, name, kw, min(ttot) AS t FROM hist WHERE kw IS NOT NULL GROUP BY ALL),
    types AS (SELECT sim, name, list(kw ORDER BY t) AS stellar_types FROM firsts GROUP BY ALL),
    agg AS (
      SELECT sim, name, count(*) AS n_snapshots, min(time_myr) AS first_time_myr, max(time_myr) AS last_time_myr,
             count(*) FILTER (WHERE state = 'single') AS single_count,
             count(*) FILTER (WHERE state = 'binary') AS binary_count,
             arg_min(mass, ttot) AS initial_mass, arg_max(mass, ttot) AS final_mass
      FROM hist GROUP BY ALL
    )
    SELECT a.*, coalesce(t.stellar_types, []::INT[]) AS stellar_types
    FROM agg a LEFT JOIN types t ON a.sim = t.sim AND a.name = t.name"""
)

ORBIT_EXTENT_PER_STAR_SQL = history(
    """SELECT sim, name, NOT bool_or(state = 'binary') AS never_binary,
       CASE WHEN NOT bool_or(state = 'binary')
              OR max(CASE WHEN state = 'binary' THEN (CASE WHEN isfinite(a_au) OR isinf(a_au) THEN a_au END) END) IS NULL THEN 1.0
            ELSE least(max(CASE WHEN state = 'binary' THEN (CASE WHEN isfinite(a_au) OR isinf(a_au) THEN a_au END) END), 5000.0) END AS extent_au
    FROM hist GROUP BY sim, name"""
)

NEAREST_SNAPSHOT_SQL = history(
    """SELECT sim, name, arg_min(ttot, (abs(ttot - 2.3), ttot)) AS ttot, arg_min(state, (abs(ttot - 2.3), ttot)) AS state
    FROM hist GROUP BY sim, name"""
)

HISTORY_TIME_RANGE_SQL = history("SELECT sim, name, ttot, state FROM hist WHERE ttot BETWEEN 2.0 AND 4.0")

HISTORY_RESAMPLING_SQL = history(
    """, g AS (
      SELECT sim, name, ttot, state,
             floor((ttot - min(ttot) OVER (PARTITION BY sim, name)) / 1.0 + 1e-9) AS g FROM hist
    )
    SELECT sim, name, ttot, state FROM (
      SELECT *, lag(g) OVER (PARTITION BY sim, name ORDER BY ttot) AS pg FROM g
    ) x WHERE pg IS NULL OR g > pg"""
)

COMPANION_CHANGES_SQL = history(
    """SELECT sim, name, ttot,
       CASE WHEN old_companion IS NULL THEN 'paired' WHEN companion_name IS NULL THEN 'unpaired' ELSE 'exchanged' END AS event,
       old_companion, companion_name AS new_companion
    FROM (
      SELECT *, lag(companion_name) OVER w AS old_companion, row_number() OVER w AS rn
      FROM hist WINDOW w AS (PARTITION BY sim, name ORDER BY ttot)
    ) x WHERE rn > 1 AND companion_name IS DISTINCT FROM old_companion"""
)

IMBH_HISTORIES_SQL = history(
    """SELECT h.sim, h.name, h.ttot, h.state, h.mass, h.companion_name FROM hist h
    WHERE EXISTS (SELECT 1 FROM stars s WHERE s.sim = h.sim AND s.name = h.name AND s.kw = 14
                  AND s.mass BETWEEN 100 AND 1e5)"""
)

HISTORY_STATE_VIEW_SQL = history(
    f""", c AS (
      SELECT sim, ttot, rdens1 * rbar AS c1, rdens2 * rbar AS c2, rdens3 * rbar AS c3 FROM headers_all
    ),
    v AS (
      SELECT h.*, c.c1, c.c2, c.c3, h.state = 'binary' AS b,
        CASE WHEN (CASE WHEN isfinite(h.a_au) OR isinf(h.a_au) THEN h.a_au END) > 0 AND (CASE WHEN isfinite(h.ecc) OR isinf(h.ecc) THEN h.ecc END) < 1 THEN least(
          {params.GW_TAU_PREFACTOR!r} * pow(h.a_au, 4) / NULLIF((h.m1 * h.m2 / NULLIF(h.m1 + h.m2, 0)) * (h.m1 + h.m2) * (h.m1 + h.m2), 0)
          * pow(1 - h.ecc * h.ecc, 3.5) / (1 + 73.0 / 24 * h.ecc * h.ecc + 37.0 / 96 * h.ecc * h.ecc * h.ecc * h.ecc),
          {params.GW_TAU_CAP_MYR!r}) END AS tau
      FROM hist h LEFT JOIN c ON h.sim = c.sim AND h.ttot = c.ttot
    )
    SELECT sim, name, ttot, b AS is_binary,
      CASE WHEN b THEN cm_x1 ELSE x1 END - c1 AS eff_x,
      CASE WHEN b THEN cm_x2 ELSE x2 END - c2 AS eff_y,
      CASE WHEN b THEN cm_x3 ELSE x3 END - c3 AS eff_z,
      CASE WHEN b THEN (CASE WHEN isfinite(a_au) OR isinf(a_au) THEN a_au END) * (1 - (CASE WHEN isfinite(ecc) OR isinf(ecc) THEN ecc END)) END AS peri_au,
      CASE WHEN b THEN sqrt(cm_v1 * cm_v1 + cm_v2 * cm_v2 + cm_v3 * cm_v3) ELSE sqrt(v1 * v1 + v2 * v2 + v3 * v3) END AS cm_speed,
      CASE WHEN b AND tau < 13799 THEN tau END AS tau_gw_myr
    FROM v"""
)

LOST_STAR_CUTOFF_SQL = history(
    """, files AS (SELECT sim, path, file_ordinal FROM kept_files),
    nf AS (SELECT sim, max(file_ordinal) AS n FROM kept_files GROUP BY sim),
    hf AS (SELECT h.sim, h.name, f.file_ordinal FROM hist h JOIN files f ON h.sim = f.sim AND h.source_path = f.path),
    present AS (SELECT DISTINCT sim, name, file_ordinal FROM hf),
    stars_t AS (SELECT DISTINCT sim, name FROM hist),
    cut AS (
      SELECT t.sim, t.name, min(k.k) AS cutoff_ordinal
      FROM stars_t t JOIN nf ON t.sim = nf.sim, range(5, nf.n + 1) k(k)
      WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.sim = t.sim AND p.name = t.name
                          AND p.file_ordinal BETWEEN k.k - 4 AND k.k)
      GROUP BY t.sim, t.name
    )
    SELECT t.sim, t.name, c.cutoff_ordinal,
           (SELECT count(*) FROM hf WHERE hf.sim = t.sim AND hf.name = t.name
              AND (c.cutoff_ordinal IS NULL OR hf.file_ordinal < c.cutoff_ordinal)) AS n_rows_kept
    FROM stars_t t LEFT JOIN cut c ON t.sim = c.sim AND t.name = c.name"""
)

ESCAPER_CENSUS_SQL = in_use(
    """, times AS (
      SELECT sim, ttot, lag(ttot) OVER (PARTITION BY sim ORDER BY ttot) AS prev_ttot FROM headers
    ),
    pres AS (
      SELECT sim, ttot, name, arg_min(mass, (src, row_index)) AS mass FROM (
        SELECT sim, ttot, name, mass, 0 AS src, row_index FROM stars
        UNION ALL SELECT sim, ttot, name1, m1, 1, row_index FROM binaries
        UNION ALL SELECT sim, ttot, name2, m2, 1, row_index FROM binaries
      ) x GROUP BY sim, ttot, name
    )
    SELECT t.sim, t.ttot, t.prev_ttot,
      (SELECT count(*) FROM pres p WHERE p.sim = t.sim AND p.ttot = t.prev_ttot
         AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.sim = t.sim AND q.ttot = t.ttot AND q.name = p.name)) AS n_lost,
      (SELECT coalesce(sum(p.mass), 0.0) FROM pres p WHERE p.sim = t.sim AND p.ttot = t.prev_ttot
         AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.sim = t.sim AND q.ttot = t.ttot AND q.name = p.name)) AS mass_lost,
      (SELECT count(*) FROM pres q WHERE q.sim = t.sim AND q.ttot = t.ttot
         AND NOT EXISTS (SELECT 1 FROM pres p WHERE p.sim = t.sim AND p.ttot = t.prev_ttot AND p.name = q.name)) AS n_new
    FROM times t WHERE t.prev_ttot IS NOT NULL"""
)

# --- stores and unions ----------------------------------------------------------------

HISTORY_STORE_LOOKUP_SQL = history(
    "SELECT sim, name, ttot, state, companion_name, mass FROM hist WHERE sim = 'n1k_sb20_r00' AND name = 12"
)

SNAPSHOT_TABLE_UNION_SQL = """
SELECT 'snap_scalars' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE snap_scalars)) AS n_columns
FROM snap_scalars
UNION ALL SELECT 'snap_singles', count(*), (SELECT count(*) FROM (DESCRIBE snap_singles)) FROM snap_singles
UNION ALL SELECT 'snap_binaries', count(*), (SELECT count(*) FROM (DESCRIBE snap_binaries)) FROM snap_binaries
UNION ALL SELECT 'snap_triples', count(*), (SELECT count(*) FROM (DESCRIBE snap_triples)) FROM snap_triples
"""

ENRICHED_SNAPSHOT_STORE_SQL = in_use(
    """, t AS (SELECT unnest(['scalars', 'singles', 'binaries', 'triples']) AS table_name),
    triples AS (
      SELECT r.sim, h.ttot FROM snap_triples r JOIN headers h
        ON r.sim = h.sim AND r.source_path = h.source_path AND r.step = h.step
    ),
    c AS (
      SELECT sim, ttot, 'scalars' AS table_name, count(*) AS n FROM headers GROUP BY ALL
      UNION ALL SELECT sim, ttot, 'singles', count(*) FROM stars GROUP BY ALL
      UNION ALL SELECT sim, ttot, 'binaries', count(*) FROM binaries GROUP BY ALL
      UNION ALL SELECT sim, ttot, 'triples', count(*) FROM triples GROUP BY ALL
    )
    SELECT h.sim, h.ttot, t.table_name, coalesce(c.n, 0) AS n_rows
    FROM headers h CROSS JOIN t LEFT JOIN c ON c.sim = h.sim AND c.ttot = h.ttot AND c.table_name = t.table_name"""
)

HEADER_UNIT_SCALES_SQL = in_use(
    """SELECT sim, source_path, arg_min(rbar, step) AS r, arg_min(vstar, step) AS v, arg_min(zmbar, step) AS m,
       arg_min(tscale, step) AS t FROM header_rows GROUP BY sim, source_path"""
)

PRIMORDIAL_BINARY_ERRORS_SQL = in_use(
    _PRIMORDIAL.replace("AND abs(name1 - name2) = 1", "")
    + """SELECT DISTINCT k.sim, 'no binary rows at time 0.0 in the first kept file' AS error
    FROM kept_files k WHERE NOT EXISTS (SELECT 1 FROM primordial p WHERE p.sim = k.sim)"""
)

BINARY_COMPANION_COMPONENTS_SQL = in_use(
    """, edges AS (
      SELECT DISTINCT sim, least(name1, name2) AS a, greatest(name1, name2) AS b FROM binaries
    ),
    both_ways AS (SELECT sim, a AS src, b AS dst FROM edges UNION SELECT sim, b, a FROM edges),
    reach AS (
      WITH RECURSIVE r(sim, src, dst) AS (
        SELECT sim, src, src FROM both_ways
        UNION
        SELECT r.sim, r.src, e.dst FROM r JOIN both_ways e ON r.sim = e.sim AND r.dst = e.src
      )
      SELECT * FROM r
    ),
    comp AS (SELECT sim, src AS name, min(dst) AS component FROM reach GROUP BY sim, src)
    SELECT sim, name, component, count(*) OVER (PARTITION BY sim, component) AS component_size FROM comp"""
)

USER_SNAPSHOT_REDUCTION_SQL = in_use(
    """, s AS (SELECT sim, ttot, count(*) AS n_stars, sum(mass) AS stellar_mass FROM stars GROUP BY ALL),
    b AS (SELECT sim, ttot, count(*) AS n_binaries FROM binaries GROUP BY ALL)
    SELECT coalesce(s.sim, b.sim) AS sim, coalesce(s.ttot, b.ttot) AS ttot, coalesce(n_stars, 0) AS n_stars,
           stellar_mass, coalesce(n_binaries, 0) AS n_binaries,
           CASE WHEN coalesce(n_stars, 0) + 2 * coalesce(n_binaries, 0) > 0
                THEN 2.0 * coalesce(n_binaries, 0) / (coalesce(n_stars, 0) + 2 * coalesce(n_binaries, 0)) END AS binary_fraction
    FROM s FULL JOIN b ON s.sim = b.sim AND s.ttot = b.ttot"""
)

USER_PRETRANSFORM_SQL = in_use(
    ", stars_d AS (SELECT *, CASE WHEN kw IN (13, 14) THEN CASE WHEN teff IS NOT NULL THEN least(greatest(teff, 1000), 1.05e6) END "
    "ELSE teff END AS teff_display, CASE WHEN kw IN (13, 14) THEN 1.2 * 1.08e-5 ELSE lum END AS lum_display "
    "FROM stars_e WHERE kw IN (0, 1))"
    + _hist_sql("stars_d", params.STAR_HIST_PRESETS, {})
)

KEPLERIAN_ELEMENTS_SQL = in_use(
    f""", k AS (
      SELECT sim, ttot, name1, name2, rel_x1 AS r1, rel_x2 AS r2, rel_x3 AS r3, rel_v1 AS w1, rel_v2 AS w2,
             rel_v3 AS w3, {params.G_PC_KMS2_MSUN!r} * (m1 + m2) AS mu,
             isfinite(rel_x1) AND isfinite(rel_x2) AND isfinite(rel_x3) AND isfinite(rel_v1) AND isfinite(rel_v2)
               AND isfinite(rel_v3) AND isfinite(m1) AND isfinite(m2) AS fin
      FROM binaries
    ),
    k2 AS (
      SELECT *, r2 * w3 - r3 * w2 AS h1, r3 * w1 - r1 * w3 AS h2, r1 * w2 - r2 * w1 AS h3,
             sqrt(r1 * r1 + r2 * r2 + r3 * r3) AS rn, w1 * w1 + w2 * w2 + w3 * w3 AS vv FROM k
    ),
    k3 AS (
      SELECT *, sqrt(h1 * h1 + h2 * h2 + h3 * h3) AS hn,
             (w2 * h3 - w3 * h2) / NULLIF(mu, 0) - r1 / NULLIF(rn, 0) AS e1,
             (w3 * h1 - w1 * h3) / NULLIF(mu, 0) - r2 / NULLIF(rn, 0) AS e2,
             (w1 * h2 - w2 * h1) / NULLIF(mu, 0) - r3 / NULLIF(rn, 0) AS e3,
             -h2 AS n1, h1 AS n2 FROM k2
    ),
    k4 AS (
      SELECT *, sqrt(e1 * e1 + e2 * e2 + e3 * e3) AS ecc, sqrt(n1 * n1 + n2 * n2) AS nn,
             coalesce(fin, false) AND rn > 0 AND hn > 0 AND mu <> 0 AS ok FROM k3
    ),
    k5 AS (
      SELECT *, CASE WHEN e3 < 0 THEN 2 * pi() - acos(greatest(-1, least(1, (n1 * e1 + n2 * e2) / NULLIF(nn * ecc, 0))))
                     ELSE acos(greatest(-1, least(1, (n1 * e1 + n2 * e2) / NULLIF(nn * ecc, 0)))) END AS w
      FROM k4
    )
    SELECT sim, ttot, name1, name2,
      CASE WHEN ok AND isfinite({params.AU_PER_PC!r} / NULLIF(2 / rn - vv / mu, 0)) THEN {params.AU_PER_PC!r} / NULLIF(2 / rn - vv / mu, 0) END AS a_au,
      CASE WHEN ok THEN (CASE WHEN isfinite(ecc) OR isinf(ecc) THEN ecc END) END AS ecc_calc,
      CASE WHEN ok THEN acos(greatest(-1, least(1, h3 / hn))) END AS inc,
      CASE WHEN ok THEN CASE WHEN nn < 1e-14 THEN 0.0 ELSE ((atan2(n2, n1) % (2 * pi())) + 2 * pi()) % (2 * pi()) END END AS node,
      CASE WHEN ok THEN CASE WHEN ecc < 1e-14 OR nn < 1e-14 THEN 0.0 ELSE ((w % (2 * pi())) + 2 * pi()) % (2 * pi()) END END AS periapsis
    FROM k5"""
)

MASS_SEGREGATION_PROFILE_SQL = (
    "SELECT sim, ttot, time_myr, shell, nshell, avmass, "
    "max(CASE WHEN shell = '100%' THEN avmass END) OVER (PARTITION BY sim, ttot) AS mean_mass, "
    "avmass / NULLIF(max(CASE WHEN shell = '100%' THEN avmass END) OVER (PARTITION BY sim, ttot), 0) AS segregation "
    "FROM (" + CURRENT_MASS_LAGRANGIAN_PROFILE_SQL + ") q"
)

DENSITY_CENTRES_SQL = in_use(
    """, objects AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY sim, ttot, kind, row_index) AS id FROM (
    SELECT sim, ttot, 1 AS kind, row_index, m1 + m2 AS m, cm_x1 AS x1, cm_x2 AS x2, cm_x3 AS x3 FROM binaries
    UNION ALL
    SELECT sim, ttot, 2, row_index, mass, x1, x2, x3 FROM stars s WHERE NOT EXISTS (
      SELECT 1 FROM binaries b WHERE b.sim = s.sim AND b.ttot = s.ttot AND s.name IN (b.name1, b.name2))
  ) o
),
pairs AS MATERIALIZED (
  SELECT a.id, b.m, sqrt(power(a.x1 - b.x1, 2) + power(a.x2 - b.x2, 2) + power(a.x3 - b.x3, 2)) AS d
  FROM objects a JOIN objects b ON a.sim = b.sim AND a.ttot = b.ttot AND a.id <> b.id
),
sixth AS (SELECT id, d FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY d) = 6),
weighted AS (
  SELECT o.*, w FROM objects o JOIN (
    SELECT s.id, coalesce(sum(p.m) FILTER (p.d < s.d), 0) / power(any_value(s.d), 3) AS w
    FROM sixth s JOIN pairs p ON p.id = s.id WHERE s.d > 0 GROUP BY s.id
  ) t ON o.id = t.id
),
centres AS (
  SELECT sim, ttot, sum(w * x1) / nullif(sum(w), 0) AS x, sum(w * x2) / nullif(sum(w), 0) AS y, sum(w * x3) / nullif(sum(w), 0) AS z
  FROM weighted GROUP BY sim, ttot
),
cores AS (
  SELECT sim, ttot, sqrt(sum(w * w * (power(x1 - x, 2) + power(x2 - y, 2) + power(x3 - z, 2))) / nullif(sum(w * w), 0)) AS r
  FROM weighted JOIN centres USING (sim, ttot) GROUP BY sim, ttot
)
SELECT h.sim, h.ttot, (SELECT count(*) FROM objects o WHERE o.sim = h.sim AND o.ttot = h.ttot) AS n_objects,
       x AS centre_x, y AS centre_y, z AS centre_z, r AS core_radius_pc,
       sqrt(power(x - rdens_pc1, 2) + power(y - rdens_pc2, 2) + power(z - rdens_pc3, 2)) AS offset_pc, rc_pc AS header_rc_pc
FROM headers_e h LEFT JOIN centres USING (sim, ttot) LEFT JOIN cores USING (sim, ttot)"""
)
