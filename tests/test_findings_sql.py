"""The fired findings (rule, tier, amount, ratio; the sentences are free
text) match a DuckDB statement of the five rules, overall and per account."""

import re

from compare import assert_same, duck
from costwise.jobs import reports, segments
from costwise.session import read_table

_COST = "CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END"


def findings_sql(keys: str) -> str:
    """SQL of the fired findings; ``keys`` is '' or 'account_id, '."""
    part = f"PARTITION BY {keys.rstrip(', ')}" if keys else ""
    join = f"USING ({keys.rstrip(', ')})" if keys else "ON true"
    group = f"GROUP BY {keys.rstrip(', ')}" if keys else ""
    return f"""
WITH c AS (SELECT {keys}user_tier, {_COST} AS cc FROM usage_metrics),
q AS (SELECT {keys}quantile_cont(cc, 0.25) AS q1, quantile_cont(cc, 0.75) AS q3 FROM c {group}),
b AS (SELECT {keys}q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
summ AS (SELECT {keys}count(*) AS n,
                round_even(CAST(sum(CAST(cc AS DECIMAL(38,18))) AS DOUBLE) / count(cc), 4) AS avg_cost,
                round_even(max(cc), 4) AS max_cost, count_if(cc < lo OR cc > hi) AS oc
         FROM c JOIN b {join} {group}),
tiers AS (SELECT {keys}user_tier, CAST(sum(CAST(cc AS DECIMAL(38,18))) AS DOUBLE) / NULLIF(count(cc), 0) AS av,
                 CAST(coalesce(sum(CAST(cc AS DECIMAL(38,18))), 0) AS DOUBLE) AS tot
          FROM c WHERE user_tier IS NOT NULL GROUP BY {keys}user_tier),
top AS (SELECT * FROM (SELECT {keys}user_tier, av, row_number() OVER ({part} ORDER BY av DESC NULLS LAST,
                                                                    user_tier) AS r FROM tiers) WHERE r = 1),
conc AS (SELECT {keys}sum(tot) AS st, max(tot) AS mt FROM tiers {group}),
rules AS (
  SELECT {keys}1 AS o, 'skew' AS rule, CAST(NULL AS BIGINT) AS tier, max_cost AS amount,
         round_even(max_cost / avg_cost, 1) AS ratio
  FROM summ WHERE avg_cost > 0 AND max_cost > 2 * avg_cost
  UNION ALL SELECT {keys}2, 'outliers', NULL, CAST(oc AS DOUBLE), NULL FROM summ WHERE oc > 0
  UNION ALL SELECT {keys}3, 'costliest_tier', user_tier, round_even(av, 4), NULL FROM top
  UNION ALL SELECT {keys}4, 'concentration', NULL, NULL, NULL FROM conc WHERE st > 0 AND mt / st > 0.35
  UNION ALL SELECT {keys}5, 'average_cost', NULL, avg_cost, NULL FROM summ)
SELECT {keys}CAST(row_number() OVER ({part} ORDER BY o) AS INTEGER) AS position, rule, tier,
       CAST(amount AS DOUBLE) AS amount, ratio
FROM rules
"""


def test_findings_match_sql(spark, sf001):
    out = reports.cost_insights(spark, sf001).drop("text")
    assert_same(out, duck(sf001), findings_sql(""))


def test_account_findings_match_sql(spark, sf001):
    out = reports.account_insights(spark, sf001).drop("text")
    assert_same(out, duck(sf001), findings_sql("account_id, "))


def test_report_numbers_its_findings(spark, sf001):
    found = [r["rule"] for r in reports.cost_insights(spark, sf001).orderBy("position").collect()]
    report = reports.analytics_report(spark, sf001).first()
    assert report["rules_fired"] == found
    assert report["column_count"] == 19
    parts = report["report"].split("\n\n")
    assert [p.split(". ", 1)[0] for p in parts] == [str(i + 1) for i in range(len(found))]


def test_each_account_gets_its_own_prompt(spark, sf001):
    metrics = read_table(spark, sf001, "usage_metrics")
    prompts = {r["account_id"]: r["prompt"] for r in segments.account_summary_prompts(spark, sf001).collect()}
    counts = {r["account_id"]: r["count"] for r in metrics.groupBy("account_id").count().collect()}
    assert prompts.keys() == counts.keys()
    for account, prompt in prompts.items():
        assert f"account_id = {account}\nconversations = {counts[account]}\n" in prompt


def test_prompt_states_the_summary(spark, sf001):
    summary = reports.structured_summary(spark, sf001).first()
    prompt = reports.summary_prompts(spark, sf001).first()
    assert prompt["tier_count"] == len(summary["tier_distribution"])
    lines = prompt["prompt"].split("\n")
    figures = dict(line.split(" = ") for line in lines if " = " in line)
    names = {"conversations": "total_rows", "mean_usd": "avg_cost", "max_usd": "max_cost", "min_usd": "min_cost",
             "iqr_outliers": "outlier_count", "iqr_lower_usd": "cost_iqr_lower", "iqr_upper_usd": "cost_iqr_upper"}
    assert {k: float(v) for k, v in figures.items()} == {k: float(summary[c]) for k, c in names.items()}
    tiers = [[float(x) for x in line.split(" | ")] for line in lines if line[:1].isdigit()]
    assert tiers == [[t["user_tier"], t["count"], round(t["avg_cost"], 4), round(t["total_cost"], 2)]
                     for t in summary["tier_distribution"]]
    assert not re.search(r"\d[eE][+-]?\d", prompt["prompt"])
    assert "five" in prompt["prompt"]
