"""How expensive each hospital is overall, whatever services and payers it publishes rates for.

The logarithm of a rate is taken as a level of its hospital plus a level of its item, a code with
a payer. Least squares gives the levels. Item levels follow from the hospital levels, which
leaves one equation for each hospital; conjugate gradients solve these by joins and sums over
the (hospital, item) counts, so neither the equations nor the levels are ever in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.components import connected_components
from chargegrid.session import materialize

# The solver stops when the equations' weighted squared error has shrunk by this factor.
TOLERANCE = 1e-24


def _levels(cells: DataFrame) -> DataFrame:
    """(hospital, rates, level) from ``cells`` (hospital, item, n, logs): the number of rates and
    the sum of their logarithms. Levels are exact up to one constant for each group of
    hospitals that items connect."""
    items = cells.groupBy("item").agg((F.sum("logs") / F.sum("n")).alias("mean"))
    start = cells.join(items, "item").groupBy("hospital").agg(F.sum("n").alias("rates"), F.sum(F.expr("logs - n * mean")).alias("error"))
    state = materialize(start.selectExpr("hospital", "rates", "0D AS level", "error", "error / rates AS step"))
    size = F.expr("coalesce(sum(error * error / rates), 0D)")
    first = left = state.agg(size).first()[0]
    # Errors this small are rounding: all hospitals have the same level.
    scale = cells.agg(F.expr("coalesce(sum(abs(logs)), 0D)")).first()[0]
    while left > max(first * TOLERANCE, (scale * 1e-15) ** 2):
        means = cells.join(state.select("hospital", "step"), "hospital").groupBy("item").agg(F.expr("sum(n * step) / sum(n)").alias("mean"))
        pull = cells.join(means, "item").groupBy("hospital").agg(F.expr("sum(n * mean)").alias("pull"))
        state = materialize(state.join(pull, "hospital").withColumn("change", F.expr("rates * step - pull")))
        curve = state.agg(F.expr("sum(step * change)")).first()[0]
        if curve <= 0:
            break
        far = F.lit(left / curve)
        state = state.withColumns({"level": F.col("level") + far * F.col("step"), "error": F.col("error") - far * F.col("change")})
        before, left = left, state.agg(size).first()[0]
        state = state.withColumn("step", F.col("error") / F.col("rates") + F.lit(left / before) * F.col("step")).drop("change", "pull")
    return state.select("hospital", "rates", "level")


def hospital_price_index(rates: DataFrame, metadata: DataFrame) -> DataFrame:
    """(hospital_name, hospital_location, rates, comparable_hospitals, price_index).

    ``rates`` is (path, code, payer_match, rate), and ``metadata`` names the hospital of each path.
    Rows without a code, payer, hospital name or a rate above 0 are left out. Hospitals are
    comparable if they share an item, directly or through others. Among comparable hospitals the
    geometric mean of the index is 1; 2 means twice as expensive for the same items.
    """
    names = metadata.where("hospital_name IS NOT NULL").select("path", "hospital_name", "hospital_location")
    rows = rates.where("code IS NOT NULL AND payer_match IS NOT NULL AND rate > 0").join(names, "path")
    hospital = F.concat(F.lit("hospital "), F.to_json(F.array("hospital_name", "hospital_location")))
    item = F.concat(F.lit("item "), F.to_json(F.array("code", "payer_match")))
    cells = materialize(rows.groupBy("hospital_name", "hospital_location", hospital.alias("hospital"), item.alias("item")).agg(
        F.count("*").alias("n"), F.sum(F.log("rate")).alias("logs")))
    groups = connected_components(cells.select(F.col("hospital").alias("a"), F.col("item").alias("b")))
    levels = materialize(_levels(cells).join(groups, F.col("hospital") == F.col("node")).drop("node"))
    middle = levels.groupBy("component").agg(F.avg("level").alias("middle"), F.count("*").alias("comparable_hospitals"))
    shown = cells.select("hospital", "hospital_name", "hospital_location").distinct()
    return levels.join(middle, "component").join(shown, "hospital").select(
        "hospital_name", "hospital_location", "rates", "comparable_hospitals", F.exp(F.col("level") - F.col("middle")).alias("price_index"))
