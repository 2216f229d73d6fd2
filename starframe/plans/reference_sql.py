"""Reference SQL for finding the files a stored product must reprocess."""

from __future__ import annotations

from starframe.operators import reference_sql as snapshot_sql

CHANGED_FILE_DETECTION_SQL = snapshot_sql.IN_USE_SQL + """
, latest AS (
  SELECT product, path, arg_max(mtime, processed_at) AS seen_mtime FROM scan_manifest GROUP BY product, path
),
products AS (SELECT DISTINCT product FROM scan_manifest),
checked AS (
  SELECT p.product, k.sim, k.path,
         CASE WHEN l.path IS NULL THEN 'new' WHEN l.seen_mtime <> k.mtime THEN 'modified' END AS reason
  FROM kept_files k CROSS JOIN products p
  LEFT JOIN latest l ON l.product = p.product AND l.path = k.path
)
SELECT product, sim, path, reason FROM checked WHERE reason IS NOT NULL
"""
