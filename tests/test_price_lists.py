"""Price lists: current editions, lists shared by files, hospitals behind charges and the price
index, on tables made up here and against brute-force versions."""

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import FILE_SCHEMA, read_table
from test_fixture_files import PREFIXES
from chargegrid.operators import hospitals as HO
from chargegrid.operators import shared_prices as SP
from chargegrid.operators.price_index import hospital_price_index
from chargegrid.plans import editions as E
from chargegrid.plans import jobs
from chargegrid.schemas import CHARGE_COLUMNS, META_COLUMNS

# ---------------------------------------------------------------- editions


def test_edition_days(spark):
    texts = ["2025-1-02", " 01/2/2025 ", "2.1.2025", "JANUARY 2, 2025", "January 02, 2025", "2025-02-30", "13/1/2025", "Janu 2, 2025", "soon", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(F.expr(E.edition_day("t"))).collect()] == [date(2025, 1, 2)] * 5 + [None] * 6


def _edition(hospital, day, codes):
    rows = "".join(f"x,{c},CPT,P,{c}0\n" for c in codes) or "x,1,RC,P,10\n"
    return (f"hospital_name,last_updated_on,version,hospital_location,hospital_address\n{hospital},\"{day}\",2,T,1 Bay St\n"
            f"description,code|1,code|1|type,payer_name,standard_charge|negotiated_dollar\n{rows}").encode()


def test_current_editions_whatever_the_order_of_arrival(spark, scratch):
    copy = _edition("", "", "7")  # no hospital name: only equal content makes it one list
    files = [("/a/old.csv", 1, _edition("A", "12/31/2024", "12")), ("/a/new.csv", 1, _edition("a", "2025-01-05", "34")), ("/a/late.csv", 9, _edition("A", "unknown", "5")),
             ("/b/1.csv", 1, _edition("B", "1/1/2025", "6")), ("/b/2.csv", 2, _edition("B", "January 1, 2025", "")),  # the current edition has no charges
             ("/c/2.csv", 3, copy), ("/c/1.csv", 3, copy), ("/d/other.csv", 3, _edition("", "", "8")), ("/e/bad.csv", 3, b"a,b\n1,2\n")]
    rows = [(p, datetime(2025, 1, day), len(c), c) for p, day, c in files]
    for run, batches in enumerate([[rows], [rows[4:], rows[:5]]]):
        target = f"{scratch}/editions-{run}"
        for batch in batches:
            E.ingest_editions(spark, spark.createDataFrame(batch, FILE_SCHEMA), target, PREFIXES)
        got = sorted((r["path"], r["code"]) for r in E.current_price_lists(spark, target).collect())
        assert got == [("/a/new.csv", "3"), ("/a/new.csv", "4"), ("/c/1.csv", "7"), ("/d/other.csv", "8")]


# ---------------------------------------------------------------- shared lists


def test_shared_lists_match_all_pairs(spark):
    rng = random.Random(5)
    base = [set(rng.sample(range(400), rng.choice([1, 4, 5, 35, 120]))) for _ in range(25)]
    sets = {f"/empty-free/{i}": s for i, s in enumerate(base)}
    for i in range(120):  # near copies on both sides of the limit, and exact ones
        s = set(rng.choice(base))
        for _ in range(rng.randint(0, max(1, len(s) // 6))):
            s.discard(rng.choice(sorted(s))) if len(s) > 1 and rng.random() < 0.6 else s.add(rng.randrange(400))
        sets[f"/near/{i}"] = s
    want = set()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and 10 * both >= 8 * len(sets[a] | sets[b]):
                want.add((a, b, len(sets[a]), len(sets[b]), both, both / len(sets[a] | sets[b])))
    prices = spark.createDataFrame([(p, str(x)) for p, s in sets.items() for x in s], "path string, price string").withColumn("price", F.encode("price", "utf-8"))
    got = [tuple(r) for r in SP.shared_price_lists(prices).collect()]
    assert len(want) > 100 and len(got) == len(set(got)) and set(got) == want
    assert SP.shared_price_lists(prices.limit(0)).count() == 0


def test_prices_ignore_spelling(spark):
    rows = [("a", "1", "Acme Health", "PPO", "$1,200.00"), ("a", "1", "acme health ppo", None, "1200"), ("a", None, "x", "y", "1"), ("a", "1", None, None, "n/a"),
            ("b", "1", "ACME", "Healthppo", " 1200.0 "), ("b", "01", "ACME", "Healthppo", "1200")]
    prices = SP.file_prices(spark.createDataFrame(rows, "path string, code string, payer_name string, plan_name string, standard_charge_negotiated_dollar string"))
    assert Counter(r["path"] for r in prices.collect()) == {"a": 1, "b": 2}
    assert prices.select("price").distinct().count() == 2


# ---------------------------------------------------------------- price index


def _index(rows):
    """{hospital: (rates, group size, index)} by dense least squares."""
    hospitals, items = (sorted({r[i] for r in rows}) for i in (0, 1))
    design = np.zeros((len(rows), len(hospitals) + len(items)))
    for i, (h, item, _) in enumerate(rows):
        design[i, hospitals.index(h)] = design[i, len(hospitals) + items.index(item)] = 1
    level = dict(zip(hospitals, np.linalg.lstsq(design, np.log([r[2] for r in rows]), rcond=None)[0]))
    group = {h: {h} for h in hospitals}
    for item in items:
        for h in [r[0] for r in rows if r[1] == item]:
            other = next(r[0] for r in rows if r[1] == item)
            if group[h] is not group[other]:
                group[h] |= group[other]
                for m in group[h]:
                    group[m] = group[h]
    return {h: (sum(r[0] == h for r in rows), len(group[h]), math.exp(level[h] - np.mean([level[m] for m in group[h]]))) for h in hospitals}


def test_price_index_matches_dense_least_squares(spark):
    rng = random.Random(3)
    # A chain of hospitals that share one item each, a dense group, and one hospital on its own.
    rows = [(f"c{i}", f"link{i + d}", rng.uniform(1, 900)) for i in range(8) for d in (0, 1) for _ in range(1 + i % 3)]
    rows += [(f"d{rng.randrange(6)}", f"item{rng.randrange(9)}", rng.uniform(1, 900)) for _ in range(200)] + [("alone", "own", 5.0)]
    names = spark.createDataFrame([(h, h, None) for h in {r[0] for r in rows}], "path string, hospital_name string, hospital_location string")

    def index(rows):
        rates = spark.createDataFrame([*[(h, i, "P", r) for h, i, r in rows], ("c0", "link0", "P", 0.0), ("c0", "link0", None, 3.0), ("lost", "link0", "P", 3.0)],
                                      "path string, code string, payer_match string, rate double")
        return {r["hospital_name"]: tuple(r)[2:] for r in hospital_price_index(rates, names).collect()}

    got, want = index(rows), _index(rows)
    assert got.keys() == want.keys()
    for h in want:
        assert got[h][:2] == want[h][:2] and got[h][2] == pytest.approx(want[h][2], rel=1e-8)
    assert got["alone"] == (1, 1, 1.0)
    assert index([]) == {}


# ---------------------------------------------------------------- hospitals behind charges


def test_charges_name_their_hospital(spark, odd):
    meta = [("A", None, None, "Tampa", "1 Bay St", None, "a.csv"), ("A", None, None, "Tampa", "1 bay st ", None, "shared.csv"),
            ("B", None, None, "Ocala", "2 Main St", "1", " SHARED.csv"), ("B", None, None, "Ocala", None, None, None)]
    names = [" A.CSV ", "a.csv", "shared.csv", "other.csv", "", None]
    charges = spark.createDataFrame([(*[None] * 18, n) for n in names] * 2, ", ".join(f"{c} string" for c in CHARGE_COLUMNS))
    got = HO.charges_with_hospital(charges, spark.createDataFrame(meta * 2, ", ".join(f"{c} string" for c in META_COLUMNS)))
    a, none = (1, "A", "Tampa", "1 Bay St", None), (0, *[None] * 4)
    assert Counter(tuple(r)[18:] for r in got.collect()) == Counter(
        [(" A.CSV ", *a), ("a.csv", *a), ("shared.csv", 2, *[None] * 4), ("other.csv", *none), ("", *none), (None, *none)] * 2)
    rows = jobs.charges_with_hospital(spark, odd).select(*CHARGE_COLUMNS).collect()
    assert Counter(tuple(r) for r in rows) == Counter(tuple(r[c] for c in CHARGE_COLUMNS) for r in read_table(odd, "loaded_charges"))
