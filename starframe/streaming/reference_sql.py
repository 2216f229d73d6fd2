"""Reference SQL for the streaming jobs: once a stream has consumed its whole table,
each equals the batch query over that table."""

from __future__ import annotations

from starframe.operators import reference_sql as snapshot_sql
from starframe.sources import reference_sql as log_sql

STREAMING_COMPACT_BINARY_LIFETIMES_SQL = (
    "SELECT sim, category, lo_name, hi_name, first_ttot, last_ttot, n_seen FROM ("
    + snapshot_sql.COMPACT_BINARY_LIFETIMES_SQL
    + ") q"
)

STREAMING_MERGER_EVENTS_SQL = (
    "SELECT sim, merger_type, time_nb, name1, name2, primary_mass FROM (" + log_sql.MERGER_EVENTS_SQL + ") q"
)

STREAMING_SNAPSHOT_PROFILES_SQL = (
    "SELECT sim, ttot, shell, rlagr, nshell FROM (" + snapshot_sql.CURRENT_MASS_LAGRANGIAN_PROFILE_SQL + ") q"
)
