"""The join that replaces scoring every name with every canonical name finds the same matches."""

import random

import numpy as np
import pandas as pd

from chargegrid.functions.similarity import token_set_bound, token_set_ratio
from chargegrid.operators import payers as P


def _made_up_names(rng, count):
    syllables = ["ca", "re", "mo", "li", "na", "hum", "an", "bl", "ue", "cross", "st", "x", "o", "ta"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(300)] + ["a", "b", "of ny", "1"]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 5))) for _ in range(count)]


def _misspelt(rng, name):
    at = rng.randrange(len(name) + 1)
    return rng.choice([name[:at] + name[at + 1 :], name[:at] + "e" + name[at:], name + " " + rng.choice(["gold", "b"]), " ".join(name.split()[:2]), name])


def test_join_equals_scoring_all_pairs(spark):
    rng = random.Random(4)
    canonical = _made_up_names(rng, 300)
    names = [_misspelt(rng, rng.choice(canonical)) for _ in range(200)] + ["", "a", "a b", "zz"]
    table = spark.createDataFrame(list(enumerate(canonical)), "ord long, name string")
    keys = P.normalize_payer(spark.createDataFrame([(n,) for n in names], "payer_name string"))
    listed, joined = (P.canonical_keys(table, limit=n) for n in (10_000, 10))
    assert isinstance(listed, list) and not isinstance(joined, list)
    for threshold in (90, 75):
        want, got = ({tuple(r) for r in P.fuzzy_key_matches(keys, c, threshold).collect()} for c in (listed, joined))
        assert got == want and sum(r[1] is not None for r in want) > 100


def test_twenty_thousand_canonical_names(spark):
    rng = random.Random(6)
    canonical = list(dict.fromkeys(_made_up_names(rng, 26_000)))[:20_000]
    table = spark.createDataFrame(pd.DataFrame({"ord": np.arange(len(canonical)), "name": canonical}))
    names = [_misspelt(rng, rng.choice(canonical)) for _ in range(12)]
    canon = P.canonical_keys(table)
    rows = canon.orderBy("place").collect()
    keys = P.normalize_payer(spark.createDataFrame([(n,) for n in names], "payer_name string"))
    for r in P.fuzzy_key_matches(keys, canon).collect():
        key = r["payer_key"]
        scores = [token_set_ratio(key, c["key"]) if token_set_bound(key, c["key"]) >= 90 else 0 for c in rows]
        best = int(np.argmax(scores))
        assert (r["fuzzy_match"], r["fuzzy_score"]) == ((rows[best]["name"], int(scores[best])) if scores[best] >= 90 else (None, 0))
