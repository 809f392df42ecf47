"""Reviews of the data itself: stored rows against later deliveries, misspelt
ids, types of incoming CSV files, and what the words of conversations cost."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import exact_sum, is_missing, nan_to_null
from costwise.operators.spelling import closest_spelling
from costwise.session import freeze, read_table
from costwise.sources.csv import DECIMAL_TEXT, USAGE_FIELDS, integer_field
from costwise.sources.store import MEASURES

# Texts that stand for a missing value in a CSV field, compared exactly.
MISSING_TEXTS = ["", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan",
                 "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
INFINITE_TEXT = r"^\s*[+-]?(?i:inf|infinity)\s*$"
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored conversations whose latest delivery brought other values.

    Values that the delivery lacks count as no difference.
    """
    stored = read_table(spark, data_dir, "stored_usage").select("id", "convo_id", *[F.col(c).alias(f"s_{c}") for c in MEASURES])
    events = read_table(spark, data_dir, "usage_events")
    types = {f.name: f.dataType for f in events.schema.fields}
    latest = (events.where("convo_id is not null").groupBy("convo_id")
              .agg(F.max(F.struct("batch_id", "line_no", *MEASURES)).alias("d")).select("convo_id", "d.*"))
    differs = [F.when(~is_missing(c, types[c]) & ~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in MEASURES]
    return (stored.join(latest, "convo_id").withColumn("changed", F.array_compact(F.array(*differs)))
            .where(F.size("changed") > 0)
            .select("id", "convo_id", "changed", F.col("s_total_cost_usd").alias("stored_cost_usd"),
                    nan_to_null("total_cost_usd").alias("delivered_cost_usd"), "batch_id", "line_no"))


def misspelt_convo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ids that the store lacks but that are within two edits of a stored one.

    Loads would store and bill them as new conversations.  Spaces around an id
    and the case of A-Z don't count; ids of fewer than 8 characters are too
    short to tell.  ``deliveries`` counts the rows delivered with the id.
    """
    def compared(column: str) -> Column:
        text = F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)
        return F.when(F.length(text) >= 8, text)

    stored = read_table(spark, data_dir, "stored_usage").select("convo_id")
    delivered = reduce(DataFrame.union, [read_table(spark, data_dir, name).select("convo_id")
                                         for name in ("usage_events", "usage_deliveries", "usage_csv")])
    unknown = freeze(delivered.where("convo_id is not null").groupBy("convo_id").agg(F.count("*").alias("deliveries"))
                     .join(stored, "convo_id", "left_anti").withColumn("text", compared("convo_id")))
    found = closest_spelling(unknown, stored.select(compared("convo_id").alias("text"), F.col("convo_id").alias("name")))
    return unknown.join(found, "text").select("convo_id", F.col("name").alias("stored_convo_id"), "distance", "deliveries")


def csv_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file and column, the type its values have and the first line that is no number."""
    found = []
    for name in USAGE_FIELDS:
        text = F.col(name)
        given = text.isNotNull() & ~text.isin(*MISSING_TEXTS)
        number = text.rlike(DECIMAL_TEXT) | text.rlike(INFINITE_TEXT)
        found.append(F.struct(
            F.lit(name).alias("column_name"), F.count_if(given).alias("given"),
            F.count_if(given & integer_field(text).isNotNull()).alias("integers"),
            F.count_if(given & number).alias("numbers"),
            F.min(F.when(given & ~number, F.col("line_no"))).alias("first_text_line")).alias(name))
    files = read_table(spark, data_dir, "usage_csv").groupBy("source_file").agg(F.count("*").alias("rows"), *found)
    kind = (F.when(F.col("given") == 0, F.lit(None)).when(F.col("integers") == F.col("given"), "bigint")
            .when(F.col("numbers") == F.col("given"), "double").otherwise("string"))
    return files.select("source_file", "rows", F.inline(F.array(*USAGE_FIELDS))).select(
        "source_file", "column_name", "rows", (F.col("rows") - F.col("given")).alias("missing"),
        kind.alias("inferred_type"), "first_text_line")


def text_term_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the conversation texts, how many conversations use it and what they cost."""
    rows = read_table(spark, data_dir, "usage_metrics")
    words = F.array_distinct(F.regexp_extract_all(F.lower("conversation_text"), F.lit(WORD), F.lit(0)))
    cost = nan_to_null("total_cost_usd")
    return (rows.select(F.explode(words).alias("word"), "total_cost_usd", "high_cost_flag").groupBy("word")
            .agg(F.count("*").alias("conversations"),
                 F.try_divide(exact_sum("total_cost_usd").cast("double"), F.count(cost)).alias("average_cost"),
                 (F.count_if("high_cost_flag") / F.count("*")).alias("high_cost_share")))


# SQL (DuckDB dialect, tables registered as views by name) stating what the
# reviews above return; tests compare them.

_DIFFERENT = ", ".join(
    f"CASE WHEN l.{c} IS NOT NULL AND NOT isnan(CAST(l.{c} AS DOUBLE)) AND l.{c} IS DISTINCT FROM s.{c} THEN '{c}' END"
    for c in MEASURES)

CHANGED_CONVERSATIONS_SQL = f"""
WITH l AS (SELECT * FROM usage_events WHERE convo_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY convo_id ORDER BY batch_id DESC, line_no DESC) = 1),
c AS (SELECT s.id, s.convo_id, list_filter([{_DIFFERENT}], lambda x: x IS NOT NULL) AS changed,
             s.total_cost_usd AS stored_cost_usd,
             CASE WHEN NOT isnan(l.total_cost_usd) THEN l.total_cost_usd END AS delivered_cost_usd, l.batch_id, l.line_no
      FROM stored_usage s JOIN l USING (convo_id))
SELECT * FROM c WHERE len(changed) > 0
"""

_MISSING_LIST = ", ".join(f"'{t}'" for t in MISSING_TEXTS)

CSV_TYPES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT source_file, line_no, '{c}' AS column_name, CASE WHEN {c} NOT IN ({_MISSING_LIST}) THEN {c} END AS v FROM usage_csv"
    for c in USAGE_FIELDS) + r""")
, k AS (SELECT *, regexp_full_match(v, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL AS whole,
               regexp_full_match(lower(v), '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\s*') AS number FROM v)
SELECT source_file, column_name, count(*) AS rows, count(*) - count(v) AS missing,
       CASE WHEN count(v) = 0 THEN NULL WHEN bool_and(whole) FILTER (v IS NOT NULL) THEN 'bigint' WHEN bool_and(number) THEN 'double' ELSE 'string' END AS inferred_type,
       min(line_no) FILTER (NOT number) AS first_text_line
FROM k GROUP BY source_file, column_name
"""

WORD_COSTS_SQL = r"""
WITH w AS (SELECT unnest(list_distinct(regexp_extract_all(lower(conversation_text), '[\p{L}\p{M}\p{Nd}]+'))) AS word,
                  CASE WHEN NOT isnan(total_cost_usd) THEN total_cost_usd END AS c, high_cost_flag AS h FROM usage_metrics)
SELECT word, count(*) AS conversations, avg(c) AS average_cost, count_if(h) / count(*) AS high_cost_share FROM w GROUP BY word
"""
