"""Files that publish largely the same prices.

A file's prices form a set, and two files match when their sets overlap by a given share. Files with
equal sets are first taken together, so a list sent a thousand times is compared once. Then only
files that share one of their rarest prices are compared: with ``n`` prices and a share ``t``,
two matching files must have one in common among the ``n - t * n + 1`` that fewest files have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions.text import WS_CHARS, decimal_text, lit
from chargegrid.session import materialize

SIMILARITY = 0.8


def file_prices(charges: DataFrame) -> DataFrame:
    """(path, price): the distinct prices of each file, as digests of code, payer label and rate.

    The label is payer and plan in lower case without any whitespace, so it does not matter where
    a file splits the two. Rows without a code or a readable negotiated dollar amount give none.
    """
    label = f"lower(translate(concat(coalesce(payer_name, ''), coalesce(plan_name, '')), {lit(WS_CHARS)}, ''))"
    rows = charges.select("path", "code", F.expr(label).alias("label"), F.expr(decimal_text("standard_charge_negotiated_dollar")).alias("rate"))
    price = F.unhex(F.md5(F.to_json(F.array("code", "label", F.col("rate").cast("string"))).cast("binary")))
    return rows.where("code IS NOT NULL AND rate IS NOT NULL").select("path", price.alias("price")).distinct()


def _rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """(head, n, price): at least those prices of each set of which a match must share one.

    Prices are ordered by the number of sets that have them, then by a hash. Counts per step of
    that order tell where to stop, so the prices of a large set are never sorted in one task.
    """
    step = F.struct("sets", F.pmod(F.xxhash64("price"), F.lit(256)).alias("part"))
    ranked = sets.join(sets.groupBy("price").agg(F.count("*").alias("sets")), "price").select("head", "n", "price", step.alias("step"))
    counts = ranked.groupBy("head", "n", "step").agg(F.count("*").alias("here"))
    before = F.sum("here").over(Window.partitionBy("head").orderBy("step")) - F.col("here")
    # The small allowance keeps rounding from shortening the list, as in 0.8 * 35.
    needed = F.col("n") - F.ceil(F.col("n") * similarity - 1e-6) + 1
    last = counts.withColumn("before", before).where(F.col("before") < needed).groupBy("head").agg(F.max("step").alias("last"))
    return ranked.join(last, "head").where("step <= last").select("head", "n", "price")


def shared_price_lists(prices: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(path_a, path_b, prices_a, prices_b, shared, similarity) for every pair of files whose
    price sets have at least ``similarity`` of their union in common. ``prices`` is
    (path, price) without repeats."""
    content = [F.count("*").alias("n"), F.expr("bit_xor(xxhash64(price))").alias("x"), F.expr("bit_xor(xxhash64(price, 1))").alias("y")]
    files = prices.groupBy("path").agg(*content)
    heads = files.groupBy("n", "x", "y").agg(F.min("path").alias("head"), F.count("*").alias("copies"))
    members = materialize(files.join(heads, ["n", "x", "y"]).select("head", "path", "n", "copies"))
    sets = materialize(prices.join(members.where("path = head").select("path", "head", "n"), "path").select("head", "n", "price"))

    rare = materialize(_rarest(sets, similarity))
    other = rare.select(F.col("head").alias("b"), F.col("n").alias("n_b"), "price")
    sized = F.least("n", "n_b") >= F.greatest("n", "n_b") * similarity - 1e-6
    candidates = rare.withColumnRenamed("head", "a").join(other, "price").where((F.col("a") < F.col("b")) & sized).select("a", "b", "n", "n_b").distinct()
    both = candidates.join(sets.select(F.col("head").alias("a"), "price"), "a").join(sets.select(F.col("head").alias("b"), "price"), ["b", "price"])
    pairs = both.groupBy("a", "b", "n", "n_b").agg(F.count("*").alias("shared"))
    alike = pairs.where(F.col("shared") / (F.col("n") + F.col("n_b") - F.col("shared")) >= similarity).select("a", "b", "shared")

    copies = members.where("path = head AND copies > 1").select(F.col("head").alias("a"), F.col("head").alias("b"), F.col("n").alias("shared"))
    side = F.struct("path", F.col("n").alias("prices"))
    ends = alike.unionByName(copies).join(members.select(F.col("head").alias("a"), side.alias("of_a")), "a").join(members.select(F.col("head").alias("b"), side.alias("of_b")), "b")
    ends = ends.where("a <> b OR of_a.path < of_b.path").select(F.least("of_a", "of_b").alias("l"), F.greatest("of_a", "of_b").alias("r"), "shared")
    return ends.select(
        F.col("l.path").alias("path_a"), F.col("r.path").alias("path_b"), F.col("l.prices").alias("prices_a"), F.col("r.prices").alias("prices_b"),
        "shared", (F.col("shared") / (F.col("l.prices") + F.col("r.prices") - F.col("shared"))).alias("similarity"))
