"""Deterministic parts of whole-table enrichment and of the usage ETL report,
checked against DuckDB statements of the same rules (the isolation flag is
random and checked by its own invariants elsewhere)."""

from compare import assert_same, duck
from costwise.jobs import batch

_FILL = "CASE WHEN isnan({c}) THEN 0 ELSE coalesce({c}, 0) END"

WHOLE_TABLE_ENRICHMENT = f"""
WITH f AS (SELECT batch_id, line_no, convo_id, coalesce(msg_count_5min, 0) AS mc,
                  coalesce(tokens_5min, 0) AS t, {_FILL.format(c='total_cost_usd')} AS c,
                  coalesce(model_tier, 0) AS mt, coalesce(user_tier, 0) AS ut FROM usage_events),
s AS (SELECT quantile_cont(c, 0.95) AS p95, avg(t) AS tm, stddev_pop(t) AS ts, avg(c) AS cm,
             stddev_pop(c) AS cs, list_sort(list_distinct(list(mt))) AS mts,
             list_sort(list_distinct(list(ut))) AS uts FROM f),
z AS (SELECT f.*, s.*, (t - tm) / NULLIF(ts, 0) AS zt, (c - cm) / NULLIF(cs, 0) AS zc FROM f CROSS JOIN s)
SELECT batch_id, line_no, convo_id, c / NULLIF(CAST(t + 1 AS DOUBLE), 0) AS cost_per_token,
       c / NULLIF(CAST(mc + 1 AS DOUBLE), 0) AS cost_per_message, coalesce(c > p95, false) AS high_cost_flag,
       CAST(coalesce(list_position(mts, mt) - 1, -1) AS INTEGER) AS model_tier_encoded,
       CAST(coalesce(list_position(uts, ut) - 1, -1) AS INTEGER) AS user_tier_encoded,
       zt AS z_score_tokens, zc AS z_score_cost,
       coalesce(abs(zt) > 3, false) OR coalesce(abs(zc) > 3, false) AS z_anomaly_flag
FROM z
"""

ETL_REPORT_WITHOUT_ISOLATION = f"""
WITH checks AS (
  SELECT batch_id, count(*) AS rows_read,
         CASE WHEN count_if(tokens_5min < 0) > 0 THEN 'negative_tokens'
              WHEN count_if(total_cost_usd < 0) > 0 THEN 'negative_cost'
              WHEN count_if(convo_id IS NULL) > 0 THEN 'null_key' END AS reason
  FROM usage_events GROUP BY batch_id),
passing AS (SELECT e.*, {_FILL.format(c='e.total_cost_usd')} AS c FROM usage_events e
            JOIN checks USING (batch_id) WHERE checks.reason IS NULL),
p95 AS (SELECT batch_id, quantile_cont(c, 0.95) AS p FROM passing GROUP BY batch_id),
high AS (SELECT batch_id, count_if(c > p) AS high_cost_count FROM passing JOIN p95 USING (batch_id)
         GROUP BY batch_id),
firsts AS (SELECT * FROM (SELECT convo_id, batch_id, row_number() OVER (
               PARTITION BY convo_id ORDER BY batch_id, line_no) AS rn FROM passing) WHERE rn = 1),
fresh AS (SELECT batch_id, count(*) AS rows_inserted FROM firsts
          WHERE convo_id NOT IN (SELECT convo_id FROM stored_usage) GROUP BY batch_id)
SELECT batch_id, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, reason,
       CAST(rows_read AS BIGINT) AS rows_read,
       CAST(coalesce(rows_inserted, 0) AS BIGINT) AS rows_inserted,
       CAST(rows_read - coalesce(rows_inserted, 0) AS BIGINT) AS rows_skipped,
       CAST(coalesce(high_cost_count, 0) AS BIGINT) AS high_cost_count
FROM checks LEFT JOIN fresh USING (batch_id) LEFT JOIN high USING (batch_id)
"""


def test_whole_table_enrichment_matches_sql(spark, sf001):
    out = batch.enrich_usage(spark, sf001).drop("iso_anomaly_flag")
    assert_same(out, duck(sf001), WHOLE_TABLE_ENRICHMENT)
