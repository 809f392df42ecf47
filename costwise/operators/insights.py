"""Rule-based cost findings, the numbered findings report and the
language-model prompt, all rendered from ``structured_summary`` rows.

The five rules, in order:

* ``skew``: average above 0 and maximum above twice the average; reports the
  maximum and maximum / average to 1 decimal.
* ``outliers``: at least one IQR outlier; reports the count.
* ``costliest_tier``: any tier present; the user tier with the highest
  average cost (lowest tier on a tie), average to 4 decimals.
* ``concentration``: tier totals sum above 0 and the largest share exceeds
  0.35; no numbers.
* ``average_cost``: always; the average cost.

An empty table gives the single ``empty`` finding instead.  Every summary
row (one per group with ``by``) is expanded with array expressions, so the
findings of all accounts come from one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.numeric import plain_number, round_even

CONCENTRATION_SHARE = 0.35
SKEW_FACTOR = 2.0

FINDING = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("tier", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("text", T.StringType()),
])


def _finding(rule: str, tier=None, amount=None, ratio=None, text=None) -> F.Column:
    def lit_or(c, t):
        return (c if isinstance(c, F.Column) else F.lit(c)).cast(t)
    return F.struct(
        F.lit(rule).alias("rule"), lit_or(tier, "bigint").alias("tier"),
        lit_or(amount, "double").alias("amount"), lit_or(ratio, "double").alias("ratio"),
        lit_or(text, "string").alias("text"))


def _money(c: F.Column) -> F.Column:
    return F.concat(F.lit("$"), plain_number(c))


def findings(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per fired finding: position (from 1 within the group), rule,
    tier, amount, ratio and a sentence."""
    by = list(by)
    avg, mx = F.col("avg_cost"), F.col("max_cost")
    tiers = F.col("tier_distribution")
    ranked = F.sort_array(F.transform(tiers, lambda t: F.struct(
        F.coalesce(-t["avg_cost"], F.lit(float("inf"))).alias("k"),
        t["user_tier"].alias("user_tier"), t["avg_cost"].alias("avg_cost"))))
    top = F.element_at(ranked, 1)
    totals = F.transform(tiers, lambda t: t["total_cost"])
    tier_sum = F.aggregate(totals, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    tier_max = F.array_max(totals)
    skew_ratio = round_even(F.try_divide(mx, avg), 1)
    top_avg = round_even(top["avg_cost"], 4)

    def percent(part: F.Column, whole: F.Column) -> F.Column:
        return F.concat(plain_number(round_even(F.try_divide(part * 100.0, whole), 1)), F.lit(" %"))

    def sentence(*parts: F.Column | str) -> F.Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    total, outliers = F.col("total_rows"), F.col("outlier_count")
    largest = F.element_at(F.filter(tiers, lambda t: t["total_cost"] == tier_max), 1)
    rules = F.array(
        F.when((avg > 0) & (mx > SKEW_FACTOR * avg), _finding(
            "skew", amount=mx, ratio=skew_ratio,
            text=sentence("One conversation took ", _money(mx), ", as much as ", plain_number(skew_ratio), " ordinary ones."))),
        F.when(outliers > 0, _finding(
            "outliers", amount=outliers,
            text=sentence(percent(outliers, total), " of all conversations (", outliers.cast("string"), ") fall outside the usual range of ",
                          _money(F.col("cost_iqr_lower")), " to ", _money(F.col("cost_iqr_upper")), "."))),
        F.when(F.size(tiers) > 0, _finding(
            "costliest_tier", tier=top["user_tier"], amount=top_avg,
            text=sentence("Serving tier ", top["user_tier"].cast("string"), " is dearest, at ", _money(top_avg), " a conversation."))),
        F.when((tier_sum > 0) & (tier_max / tier_sum > CONCENTRATION_SHARE), _finding(
            "concentration",
            text=sentence("Tier ", largest["user_tier"].cast("string"), " alone accounts for ", percent(tier_max, tier_sum), " of the bill."))),
        _finding("average_cost", amount=avg,
                 text=sentence("Over ", total.cast("string"), " conversations the mean is ", _money(avg), ".")),
    )
    empty = F.array(_finding("empty", text=F.lit("Nothing stored yet: 0 conversations.")))
    fired = F.when(F.col("total_rows") == 0, empty).otherwise(F.filter(rules, lambda r: r.isNotNull()))
    return summary.select(*by, F.posexplode(fired).alias("_p", "_f")).select(
        *by, (F.col("_p") + 1).cast("int").alias("position"),
        "_f.rule", "_f.tier", "_f.amount", "_f.ratio", "_f.text")


def numbered_report(found: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """rules_fired in order and the findings joined as 'N. text' with blank
    lines between; an empty table's notice stays unnumbered."""
    by = list(by)
    rows = F.sort_array(F.collect_list(F.struct("position", "rule", "text")))
    grouped = found.groupBy(*by).agg(rows.alias("_r")) if by else found.agg(rows.alias("_r"))
    numbered = F.transform(F.col("_r"), lambda r: F.when(
        r["rule"] == "empty", r["text"]).otherwise(
        F.concat(r["position"].cast("string"), F.lit(". "), r["text"])))
    return grouped.select(*by, F.transform(F.col("_r"), lambda r: r["rule"]).alias("rules_fired"),
                          F.array_join(numbered, "\n\n").alias("report"))


def summary_prompt(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each summary row, a prompt that asks for five insights: the figures
    as ``name = value`` lines, a table with a line per user tier, then the task.
    Group keys in ``by`` are kept; ``tier_count`` is the number of tier lines."""
    tiers = F.col("tier_distribution")

    def row(*cells: F.Column) -> F.Column:
        return F.concat_ws(" | ", *[F.coalesce(c, F.lit("-")) for c in cells])

    figures = [("conversations", F.col("total_rows").cast("string")), ("mean_usd", plain_number(F.col("avg_cost"))),
               ("max_usd", plain_number(F.col("max_cost"))), ("min_usd", plain_number(F.col("min_cost"))),
               ("iqr_outliers", F.col("outlier_count").cast("string")),
               ("iqr_lower_usd", plain_number(F.col("cost_iqr_lower"))), ("iqr_upper_usd", plain_number(F.col("cost_iqr_upper")))]
    lines = F.transform(tiers, lambda t: row(
        t["user_tier"].cast("string"), t["count"].cast("string"),
        plain_number(round_even(t["avg_cost"], 4)), plain_number(round_even(t["total_cost"], 2))))
    prompt = F.concat_ws(
        "\n", F.lit("Chatbot spending, from the stored usage table."),
        *[F.concat(F.lit(f"{key} = "), F.coalesce(F.col(key).cast("string"), F.lit("-"))) for key in by],
        *[F.concat(F.lit(f"{name} = "), F.coalesce(value, F.lit("-"))) for name, value in figures],
        F.lit("user_tier | conversations | mean_usd | total_usd"), lines,
        F.lit("Task: name five insights for management. Say what drives the cost, where risks lie "
              "and what follows for the business."))
    return summary.select(*by, prompt.alias("prompt"), F.size(tiers).cast("int").alias("tier_count"))
