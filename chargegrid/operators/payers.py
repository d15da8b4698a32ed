"""Payer-name standardization: normalized keys, alias rules, fuzzy matching and mappings.

The expensive part (token-set similarity) depends only on a name's normalized key, so it
runs once per distinct key, in a pandas UDF that scores the key against the canonical
list. A canonical list of checked size is shipped to the tasks; a longer one stays a table, and
only names that share rare words or letters are scored. Results come back to the charge rows through a join on the raw payer name with
a mapping that has been written first: Spark knows its size, broadcasts it when it is small,
so that charge rows stay where they are, and splits hot payer names when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions import duck
from chargegrid.functions.names import payer_key
from chargegrid.functions.similarity import best_payer_udf
from chargegrid.functions.text import ident, title_case
from chargegrid.operators.reshape import MAX_DICTIONARY_ROWS
from chargegrid.operators.similar_names import best_matches
from chargegrid.schemas import CHARGE_COLUMNS
from chargegrid.session import new_run_dir, saved

Canonical = list[tuple[str, str]] | DataFrame

THRESHOLD = 90
LEARNED_CANONICAL_SIZE = 200


def require_column(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise ValueError(f"column '{column}' not found")


def normalize_payer(charges: DataFrame, column: str = "payer_name") -> DataFrame:
    """(payer_name, payer_key) for each distinct name, NULL included."""
    require_column(charges, column)
    names = charges.select(F.col(column).alias("payer_name")).distinct()
    return names.select("payer_name", F.expr(payer_key("payer_name")).alias("payer_key"))


def distinct_values(df: DataFrame, column: str = "payer_name") -> DataFrame:
    """Distinct non-NULL values of a column, compared exactly."""
    require_column(df, column)
    return df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()


def rule_keys(rules: DataFrame) -> DataFrame:
    """(rule_key, rule_match): rules keyed by their normalized alias; the highest ord wins."""
    keyed = rules.select(F.expr(payer_key("alias")).alias("rule_key"), "ord", "canonical_name")
    return keyed.groupBy("rule_key").agg(F.max_by("canonical_name", "ord").alias("rule_match"))


def canonical_keys(canonical: DataFrame, name_col: str = "name", ord_col: str = "ord", limit: int = MAX_DICTIONARY_ROWS) -> Canonical:
    """Keys and display names in tie-break order: a list of (key, name), or a table of (key, place,
    name) if there are more than ``limit``. Names that normalize alike keep the lowest position
    and the highest position's name."""
    keyed = canonical.select(F.expr(payer_key(ident(name_col))).alias("key"), F.col(ord_col).alias("ord"), F.col(name_col).alias("name"))
    merged = keyed.groupBy("key").agg(F.min("ord").alias("place"), F.max_by("name", "ord").alias("name"))
    rows = merged.orderBy("place").limit(limit + 1).collect()
    return merged if len(rows) > limit else [(r["key"], r["name"]) for r in rows]


def fuzzy_key_matches(keys: DataFrame, canon: Canonical, threshold: float = THRESHOLD) -> DataFrame:
    """(payer_key, fuzzy_match, fuzzy_score) for distinct keys: the best canonical name by
    token-set ratio, ties to the earliest; below the threshold, or for an empty key, NULL and 0.
    A short canonical list is scored in full, a long one is joined first on what similar names
    share."""
    distinct = keys.select("payer_key").distinct()
    if isinstance(canon, DataFrame):
        best = best_matches(distinct.select(F.col("payer_key").alias("key")), canon, threshold)
        return distinct.join(best, F.col("payer_key") == F.col("key"), "left").select(
            "payer_key", F.col("name").alias("fuzzy_match"), F.coalesce(F.floor("score"), F.lit(0)).cast("int").alias("fuzzy_score"))
    ckeys = [k for k, _ in canon]
    names = F.array(*[F.lit(n) for _, n in canon]) if canon else F.array().cast("array<string>")
    scored = distinct.withColumn(
        "best", F.when(F.col("payer_key") != "", best_payer_udf(ckeys, threshold)(F.col("payer_key")))
    )
    ok = F.col("best.score") >= threshold
    return scored.select(
        "payer_key",
        F.when(ok, F.get(names, F.col("best.pos"))).alias("fuzzy_match"),
        F.when(ok, F.floor(F.col("best.score"))).otherwise(F.lit(0)).cast("int").alias("fuzzy_score"),
    )


def key_mapping(keys: DataFrame, rules: DataFrame, canon: Canonical, threshold: float = THRESHOLD) -> DataFrame:
    """(payer_key, is_rule, payer_match, match_score) for distinct keys: rules first, then fuzzy
    scoring of the keys no rule covers."""
    distinct = keys.select("payer_key").distinct()
    ruled = distinct.join(rule_keys(rules), distinct["payer_key"] == F.col("rule_key"), "left").drop("rule_key")
    unruled = ruled.filter(F.col("rule_match").isNull()).select("payer_key")
    fuzzy = fuzzy_key_matches(unruled, canon, threshold)
    out = ruled.join(fuzzy, "payer_key", "left")
    is_rule = F.col("rule_match").isNotNull()
    return out.select(
        "payer_key",
        is_rule.alias("is_rule"),
        F.when(is_rule, F.col("rule_match")).otherwise(F.col("fuzzy_match")).alias("payer_match"),
        F.when(is_rule, F.lit(100)).otherwise(F.coalesce("fuzzy_score", F.lit(0))).cast("int").alias("match_score"),
    )


def name_mapping(charges: DataFrame, rules: DataFrame, canon: Canonical, column: str = "payer_name",
                 threshold: float = THRESHOLD, include_null: bool = False) -> DataFrame:
    """(payer_name, payer_norm, is_rule, payer_canonical, match_score), one row per distinct
    raw name (and one for NULL when ``include_null``)."""
    require_column(charges, column)
    names = charges.select(F.col(column).alias("payer_name")).distinct()
    if not include_null:
        names = names.filter(F.col("payer_name").isNotNull())
    keyed = names.select("payer_name", F.expr(payer_key("payer_name")).alias("payer_key"))
    mapped = keyed.join(key_mapping(keyed, rules, canon, threshold), "payer_key", "left")
    return mapped.select(
        "payer_name",
        F.col("payer_key").alias("payer_norm"),
        "is_rule",
        F.col("payer_match").alias("payer_canonical"),
        "match_score",
    )


def match_payer_rules(charges: DataFrame, rules: DataFrame) -> DataFrame:
    """(payer_name, payer_match, 100) for distinct names whose key equals a rule key."""
    names = distinct_values(charges, "payer_name").withColumnRenamed("value", "payer_name")
    keyed = names.select("payer_name", F.expr(payer_key("payer_name")).alias("payer_key"))
    hits = keyed.join(rule_keys(rules), keyed["payer_key"] == F.col("rule_key"))
    return hits.select("payer_name", F.col("rule_match").alias("payer_match"), F.lit(100).alias("match_score"))


def match_payer_fuzzy(charges: DataFrame, rules: DataFrame, canon: Canonical, threshold: float = THRESHOLD) -> DataFrame:
    """(payer_name, payer_key, payer_match, match_score) for distinct names without a rule hit."""
    names = distinct_values(charges, "payer_name").withColumnRenamed("value", "payer_name")
    keyed = names.select("payer_name", F.expr(payer_key("payer_name")).alias("payer_key"))
    unruled = keyed.join(rule_keys(rules), keyed["payer_key"] == F.col("rule_key"), "left_anti")
    fuzzy = fuzzy_key_matches(unruled, canon, threshold)
    out = unruled.join(fuzzy, "payer_key", "left")
    return out.select(
        "payer_name",
        "payer_key",
        F.col("fuzzy_match").alias("payer_match"),
        F.coalesce("fuzzy_score", F.lit(0)).cast("int").alias("match_score"),
    )


def build_payer_mapping(charges: DataFrame, rules: DataFrame, canon: Canonical, threshold: float = THRESHOLD) -> DataFrame:
    """(payer_name, payer_norm, payer_canonical, match_score) for distinct non-NULL names."""
    return name_mapping(charges, rules, canon, threshold=threshold).drop("is_rule")


def standardize_payers(charges: DataFrame, rules: DataFrame, canon: Canonical, column: str = "payer_name",
                       threshold: float = THRESHOLD, replace: bool = False,
                       out_cols: tuple[str, str, str] = ("payer_clean", "payer_match", "match_score")) -> DataFrame:
    """Every row with its normalized key, canonical match and score added.

    A NULL name has the empty key, which matches only a rule whose alias normalizes to empty.
    With ``replace``, the payer column takes the match where there is one.
    """
    require_column(charges, column)
    folder = new_run_dir(charges.sparkSession, "payer_mapping")
    mapping = saved(name_mapping(charges, rules, canon, column, threshold, include_null=True), folder)
    clean_col, match_col, score_col = out_cols
    joined = charges.join(mapping, charges[column].eqNullSafe(mapping["payer_name"]), "left")
    keep = [charges[c] for c in charges.columns]
    if replace:
        keep = [
            (F.coalesce(mapping["payer_canonical"], charges[c]).alias(c) if c == column else charges[c])
            for c in charges.columns
        ]
    return joined.select(
        *keep,
        mapping["payer_norm"].alias(clean_col),
        mapping["payer_canonical"].alias(match_col),
        F.coalesce(mapping["match_score"], F.lit(0)).cast("int").alias(score_col),
    )


def apply_payer_mapping(charges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join a (payer_name, payer_canonical, match_score) mapping back to every row on the exact
    name; the payer becomes the match where there is one."""
    m = mapping.select(
        F.col("payer_name").alias("m_name"), F.col("payer_canonical").alias("payer_match"), "match_score"
    )
    joined = charges.join(m, charges["payer_name"] == m["m_name"], "left")
    return joined.select(
        *[
            (F.coalesce(F.col("payer_match"), charges["payer_name"]).alias(c) if c == "payer_name" else charges[c])
            for c in charges.columns
        ],
        "payer_match",
        F.coalesce("match_score", F.lit(0)).cast("int").alias("match_score"),
    )


def standardize_two_pass(charges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pass 2: every row with payer_norm, payer_canonical and match_score from a pass-1 mapping
    of distinct non-NULL names ('' , NULL, 0 for a NULL name); the payer is replaced by its
    canonical name where there is one."""
    m = mapping.select(
        F.col("payer_name").alias("m_name"), "payer_norm", "payer_canonical", "match_score"
    )
    joined = charges.join(m, charges["payer_name"] == m["m_name"], "left")
    return joined.select(
        *[
            (F.coalesce(F.col("payer_canonical"), charges["payer_name"]).alias(c) if c == "payer_name" else charges[c])
            for c in CHARGE_COLUMNS
        ],
        F.coalesce(F.col("payer_norm"), F.lit("")).alias("payer_norm"),
        "payer_canonical",
        F.coalesce("match_score", F.lit(0)).cast("int").alias("match_score"),
    )


def learn_canonical_payers(charges: DataFrame, k: int = LEARNED_CANONICAL_SIZE, column: str = "payer_name") -> DataFrame:
    """(rank, payer_key, rows, name): the k most frequent keys (ties by key), less the empty
    key, title-cased. Counting is a partial aggregation; the top k is a bounded take."""
    require_column(charges, column)
    counts = charges.groupBy(F.expr(payer_key(ident(column))).alias("payer_key")).agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc("payer_key")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("payer_key"))).cast("int").alias("rank"),
        "payer_key",
        "rows",
    )
    return ranked.filter(F.col("payer_key") != "").select("rank", "payer_key", "rows", F.expr(title_case("payer_key")).alias("name"))


# DuckDB statements of the same results over ``loaded_charges`` and ``payer_rules``.
DISTINCT_PAYER_NAMES_SQL = "SELECT DISTINCT payer_name AS value FROM loaded_charges WHERE payer_name IS NOT NULL"
PAYER_KEYS_SQL = (
    f"SELECT payer_name, {duck.payer_key('payer_name')} AS payer_key "
    "FROM (SELECT DISTINCT payer_name FROM loaded_charges) d"
)
RULE_MATCHES_SQL = (
    "WITH r AS (SELECT " + duck.payer_key("alias") + " AS rule_key, canonical_name, ord FROM payer_rules), "
    "k AS (SELECT rule_key, arg_max(canonical_name, ord) AS payer_match FROM r GROUP BY rule_key), "
    "n AS (SELECT DISTINCT payer_name, " + duck.payer_key("payer_name") + " AS payer_key "
    "FROM loaded_charges WHERE payer_name IS NOT NULL) "
    "SELECT n.payer_name, k.payer_match, 100 AS match_score FROM n JOIN k ON n.payer_key = k.rule_key"
)
