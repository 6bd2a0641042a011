"""Plain SQL statement of the identity clusters, for DuckDB (see :mod:`marts_sql`).

The clusters are computed as plain reachability with a recursive query - the
direct definition of a connected component - as a check of the iterative
label propagation the Spark job uses.
"""

from __future__ import annotations

from clickmart.plans.marts_sql import _current_cte
from clickmart.schemas import ZERO_UUID

VISITOR_IDENTITY_COMPONENTS_SQL = f"""WITH RECURSIVE {_current_cte("device_events", "de")},
ids AS (
  SELECT CASE WHEN user_custom_id <> '' THEN '0:' || user_custom_id END AS c,
         CASE WHEN user_domain_id <> '{ZERO_UUID}' THEN '1:' || user_domain_id END AS d
  FROM de),
nodes AS (SELECT c AS id FROM ids WHERE c IS NOT NULL UNION SELECT d FROM ids WHERE d IS NOT NULL),
edges AS (
  SELECT c AS a, d AS b FROM ids WHERE c IS NOT NULL AND d IS NOT NULL
  UNION SELECT d, c FROM ids WHERE c IS NOT NULL AND d IS NOT NULL),
reach(a, b) AS (
  SELECT id, id FROM nodes
  UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b)
SELECT CASE WHEN left(a, 1) = '0' THEN 'custom' ELSE 'domain' END AS id_kind,
       substr(a, 3) AS id_value, substr(min(b), 3) AS cluster
FROM reach GROUP BY a"""
