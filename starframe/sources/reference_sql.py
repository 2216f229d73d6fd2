"""Reference SQL for the log queries, over the raw ``log_lines`` table.

Each constant states plainly what the matching log reader returns with its
default parameters; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from starframe.sources.logs import lagr_columns

_BASE = "string_split(path, '/')[-1]"

_SCALES = rf"""
outs AS (
  SELECT sim, path, line_no, line,
         TRY_CAST(regexp_extract({_BASE}, '-(\d+)\.out$', 1) AS BIGINT) AS log_no
  FROM log_lines WHERE {_BASE} LIKE 'N%' AND {_BASE} LIKE '%out'
),
chosen AS (
  SELECT sim, arg_min(path, (coalesce(log_no, 4611686018427387904), path)) AS path
  FROM (SELECT DISTINCT sim, path, log_no FROM outs) o GROUP BY sim
),
first_line AS (
  SELECT o.sim, arg_min(o.line, o.line_no) AS line
  FROM outs o JOIN chosen c ON o.sim = c.sim AND o.path = c.path
  WHERE contains(o.line, 'PHYSICAL SCALING') GROUP BY o.sim
),
scales AS (
  SELECT sim,
    TRY_CAST(regexp_extract(string_split(line, ':')[-1], '(^|[^A-Za-z<])R\*\s*=\s*([-+0-9.EeDd]+)', 2) AS DOUBLE) AS r,
    TRY_CAST(regexp_extract(string_split(line, ':')[-1], '(^|[^A-Za-z<])V\*\s*=\s*([-+0-9.EeDd]+)', 2) AS DOUBLE) AS v,
    TRY_CAST(regexp_extract(string_split(line, ':')[-1], '(^|[^A-Za-z<])M\*\s*=\s*([-+0-9.EeDd]+)', 2) AS DOUBLE) AS m,
    TRY_CAST(regexp_extract(string_split(line, ':')[-1], '(^|[^A-Za-z<])T\*\s*=\s*([-+0-9.EeDd]+)', 2) AS DOUBLE) AS t
  FROM first_line
)
"""

UNIT_SCALES_SQL = "WITH " + _SCALES + "SELECT sim, r, v, m, t FROM scales"

RUN_PARAMETERS_SQL = r"""
WITH decks AS (SELECT sim, min(path) AS path FROM log_lines WHERE path LIKE '%.inp.init' GROUP BY sim)
SELECT l.sim, 'N' AS key,
       arg_min(regexp_extract(l.line, '(?i)(^|[^A-Za-z0-9_])N\s*=\s*([^,\s/]+)', 2), l.line_no) AS value
FROM log_lines l JOIN decks d ON l.sim = d.sim AND l.path = d.path
WHERE regexp_matches(l.line, '(?i)(^|[^A-Za-z0-9_])N\s*=\s*([^,\s/]+)')
GROUP BY l.sim
"""


def _field(name: str, cast: str) -> str:
    raw = f"tok[list_position(header, '{name}')]"
    if cast in ("BIGINT", "INT"):
        return f"TRY_CAST(trunc(TRY_CAST({raw} AS DOUBLE)) AS {cast})"
    return f"TRY_CAST({raw} AS DOUBLE)"


_EVENTS = rf"""
ev_lines AS (
  SELECT sim, path, line_no, line,
         CASE WHEN {_BASE} LIKE 'coll.13%' THEN 'collision' ELSE 'coalescence' END AS merger_type
  FROM log_lines WHERE {_BASE} LIKE 'coll.13%' OR {_BASE} LIKE 'coal.24%'
),
ev_header AS (SELECT path, string_split_regex(trim(line), '\s+') AS header FROM ev_lines WHERE line_no = 5),
ev_data AS (
  SELECT e.*, string_split_regex(trim(line), '\s+') AS tok FROM ev_lines e
  WHERE line_no > 5 AND NOT (merger_type = 'collision' AND line_no = 6) AND trim(line) <> ''
),
parsed AS (
  SELECT d.sim, d.merger_type, d.path, d.line_no,
         {_field('TIME[NB]', 'DOUBLE')} AS time_nb,
         {_field('NAME(I1)', 'BIGINT')} AS name1, {_field('NAME(I2)', 'BIGINT')} AS name2,
         {_field('K*(I1)', 'INT')} AS kw1, {_field('K*(I2)', 'INT')} AS kw2,
         {_field('M(I1)[M*]', 'DOUBLE')} AS m1, {_field('M(I2)[M*]', 'DOUBLE')} AS m2
  FROM ev_data d JOIN ev_header h ON d.path = h.path
),
kept AS (
  SELECT * FROM (
    SELECT *, max(time_nb) OVER (PARTITION BY sim, merger_type ORDER BY path, line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rm
    FROM parsed
  ) p WHERE time_nb = rm
),
events AS (
  SELECT k.sim, k.merger_type, k.time_nb, k.time_nb * s.t AS time_myr, k.name1, k.name2, k.kw1, k.kw2, k.m1, k.m2,
         greatest(k.m1, k.m2) AS primary_mass, least(k.m1, k.m2) AS secondary_mass,
         least(k.m1, k.m2) / NULLIF(greatest(k.m1, k.m2), 0) AS mass_ratio,
         greatest(k.kw1, k.kw2) AS primary_kw, least(k.kw1, k.kw2) AS secondary_kw
  FROM kept k LEFT JOIN scales s ON k.sim = s.sim
)
"""


def _label(c: str) -> str:
    from starframe.operators.reference_sql import kw_label_sql

    return kw_label_sql(c)


MERGER_EVENTS_SQL = (
    "WITH "
    + _SCALES
    + ", "
    + _EVENTS
    + f"SELECT *, ({_label('primary_kw')} || '-' || {_label('secondary_kw')}) AS stellar_type FROM events"
)

COMPACT_MERGERS_SQL = (
    "WITH "
    + _SCALES
    + ", "
    + _EVENTS
    + """SELECT sim, 'bh_bh' AS selection, merger_type, time_myr, primary_mass, mass_ratio FROM events
    WHERE kw1 = 14 AND kw2 = 14
    UNION ALL
    SELECT sim, 'compact_compact', merger_type, time_myr, primary_mass, mass_ratio FROM events
    WHERE kw1 BETWEEN 10 AND 14 AND kw2 BETWEEN 10 AND 14"""
)

GW_CATALOG_RATIOS_SQL = """
SELECT event, mass_1_source, mass_2_source / NULLIF(mass_1_source, 0) AS q,
       (mass_2_source + mass_2_source_lower) / NULLIF(mass_1_source + mass_1_source_upper, 0)
         - mass_2_source / NULLIF(mass_1_source, 0) AS q_lower_offset,
       (mass_2_source + mass_2_source_upper) / NULLIF(mass_1_source + mass_1_source_lower, 0)
         - mass_2_source / NULLIF(mass_1_source, 0) AS q_upper_offset
FROM gw_catalog
"""

SIMULATED_VS_OBSERVED_MERGERS_SQL = (
    "WITH "
    + _SCALES
    + ", "
    + _EVENTS
    + """SELECT 'simulation' AS origin, sim AS label, primary_mass, mass_ratio, NULL::DOUBLE AS m1_lower,
       NULL::DOUBLE AS m1_upper, NULL::DOUBLE AS q_lower, NULL::DOUBLE AS q_upper
    FROM events WHERE kw1 BETWEEN 10 AND 14 AND kw2 BETWEEN 10 AND 14
    UNION ALL
    SELECT 'observed', event, mass_1_source, mass_2_source / NULLIF(mass_1_source, 0),
       mass_1_source_lower, mass_1_source_upper,
       (mass_2_source + mass_2_source_lower) / NULLIF(mass_1_source + mass_1_source_upper, 0)
         - mass_2_source / NULLIF(mass_1_source, 0),
       (mass_2_source + mass_2_source_upper) / NULLIF(mass_1_source + mass_1_source_lower, 0)
         - mass_2_source / NULLIF(mass_1_source, 0)
    FROM gw_catalog"""
)

_LISTING_FIELDS = (
    ("TIME", "time", "DOUBLE"), ("NAME(I1)", "name1", "BIGINT"), ("NAME(I2)", "name2", "BIGINT"),
    ("K*(I1)", "kw1", "INT"), ("K*(I2)", "kw2", "INT"), ("M1[M*]", "m1", "DOUBLE"), ("M2[M*]", "m2", "DOUBLE"),
    ("ECC", "ecc", "DOUBLE"), ("A[AU]", "a_au", "DOUBLE"), ("P[D]", "period_d", "DOUBLE"), ("EB", "eb", "DOUBLE"),
)

BINARY_LISTINGS_SQL = rf"""
WITH l AS (
  SELECT sim, path, line_no, line,
         CASE WHEN {_BASE} LIKE 'bdat.9%' THEN 'bdat' ELSE 'bwdat' END AS listing,
         CASE WHEN {_BASE} LIKE 'bdat.9%' THEN 1 ELSE 2 END AS header_line
  FROM log_lines WHERE {_BASE} LIKE 'bdat.9%' OR {_BASE} LIKE 'bwdat.19%'
),
h AS (SELECT path, string_split_regex(trim(line), '\s+') AS header FROM l WHERE line_no = header_line),
d AS (SELECT l.*, string_split_regex(trim(line), '\s+') AS tok FROM l WHERE line_no > header_line AND trim(line) <> '')
SELECT d.sim, d.listing, d.path, d.line_no,
  {", ".join(f"{_field(h, c)} AS {n}" for h, n, c in _LISTING_FIELDS)}
FROM d JOIN h ON d.path = h.path
"""

LAGR_REJECTED_LINES_SQL = rf"""
WITH l AS (
  SELECT sim, path, line_no, string_split_regex(trim(line), '\s+') AS tok FROM log_lines
  WHERE {_BASE} LIKE 'lagr.7%' AND line_no > 2 AND trim(line) <> ''
)
SELECT sim, path, line_no, len(list_filter(tok, lambda x: TRY_CAST(x AS DOUBLE) IS NULL))::INT AS n_bad_fields
FROM l WHERE len(list_filter(tok, lambda x: TRY_CAST(x AS DOUBLE) IS NULL)) > 0
"""

_LAGR_COLS = ", ".join(f"({i + 2}, '{m}', '{s}')" for i, (m, s) in enumerate(lagr_columns()))

_LAGR = rf"""
lagr AS (
  SELECT sim, path, line_no, string_split_regex(trim(line), '\s+') AS tok FROM log_lines
  WHERE {_BASE} LIKE 'lagr.7%' AND line_no > 2 AND trim(line) <> ''
),
clean AS (
  SELECT *, list_transform(tok, lambda x: TRY_CAST(x AS DOUBLE)) AS vals FROM lagr
  WHERE len(list_filter(tok, lambda x: TRY_CAST(x AS DOUBLE) IS NULL)) = 0
),
last_line AS (SELECT sim, vals[1] AS time, arg_max(vals, (path, line_no)) AS vals FROM clean GROUP BY sim, vals[1]),
cols AS (SELECT * FROM (VALUES {_LAGR_COLS}) c(pos, metric, shell)),
long0 AS (
  SELECT l.sim, l.time * s.t AS time_myr, c.metric, c.shell,
         l.vals[c.pos] * CASE WHEN c.metric LIKE 'rlagr%' THEN s.r WHEN c.metric = 'avmass' THEN s.m
                              WHEN c.metric = 'nshell' THEN 1.0 WHEN c.metric LIKE 'sigma%' THEN s.v * s.v
                              ELSE s.v END AS value
  FROM last_line l JOIN scales s ON l.sim = s.sim CROSS JOIN cols c
),
profile AS (
  SELECT * FROM long0
  UNION ALL
  SELECT sim, time_myr, regexp_replace(metric, '2$', ''), shell, CASE WHEN value >= 0 THEN sqrt(value) END
  FROM long0 WHERE metric IN ('sigma2', 'sigma_r2', 'sigma_t2')
)
"""

LAGRANGIAN_LOG_PROFILE_SQL = "WITH " + _SCALES + ", " + _LAGR + "SELECT sim, time_myr, metric, shell, value FROM profile"

CLUSTER_MASS_SERIES_SQL = (
    "WITH "
    + _SCALES
    + ", "
    + _LAGR
    + """SELECT sim, time_myr, max(CASE WHEN metric = 'avmass' THEN value END) * max(CASE WHEN metric = 'nshell' THEN value END) AS total_mass
    FROM profile WHERE shell = '100%' AND time_myr > 0 AND metric IN ('avmass', 'nshell')
    GROUP BY sim, time_myr
    HAVING max(CASE WHEN metric = 'avmass' THEN value END) IS NOT NULL
       AND max(CASE WHEN metric = 'nshell' THEN value END) IS NOT NULL"""
)

PROFILE_SERIES_SELECTION_SQL = (
    "WITH "
    + _SCALES
    + ", "
    + _LAGR
    + """SELECT sim, time_myr, shell, value FROM profile
    WHERE metric = 'rlagr' AND shell IN ('<RC', '10%', '30%', '50%', '70%', '90%', '95%') AND time_myr > 0"""
)
