"""Phrase mining, the n-gram join and conversation repair against brute-force versions."""

import hashlib
import itertools
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid.llm import dialogue, jaccard, phrases

WS = "\x20\t\n\x0b\x0c\r"


# ---------------------------------------------------------------- n-gram join


def _shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def _classes(texts):
    """(n_shingles, component) of each text by comparing all pairs."""
    sets, part = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    return [(len(s), p) for s, p in zip(sets, part)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] * rng.randrange(2)
    return " ".join(words)


def test_join_links_what_all_pairs_link(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one", "one two three four", "ONE two\nthree four", "one two three four five"]
    for length in [*range(5, 30), 40, 60, 90, 150, 400] * 2:  # made-up texts, each with copies edited at places near the limit
        base = [f"w{rng.randrange(500)}" for _ in range(length)]
        texts += [" ".join(base), *(_edited(rng, base, e) for e in {0, 1, 2, max(1, length // 60), max(1, length // 45), max(1, length // 30)})]
    texts += [" ".join(base[:k] + base[: length - k]) for k in (1, 9, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_shingles", F.lit("clashes"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert got == dict(enumerate(_classes(texts)))
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_join_frees_the_disk_of_finished_steps(spark, monkeypatch):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    partners, left = jaccard._likely_partners, []

    def shuffles():
        return {int(f.name.split("_")[1]) for d in folders for f in Path(d.getPath()).rglob("shuffle_*.index")}

    def counted(members, turn):
        for _ in range(40):  # Spark deletes in the background
            held = len(shuffles() - before)
            if held <= 3:
                break
            time.sleep(0.25)
        left.append(held)
        return partners(members, turn)

    docs = spark.createDataFrame([(n, " ".join(f"w{n % 20}-{k}" for k in range(60 + n // 20))) for n in range(60)], "doc_id long, text string")
    monkeypatch.setattr(jaccard, "_likely_partners", counted)
    monkeypatch.setattr(jaccard, "ROUNDS", 1)
    before = shuffles()
    found = jaccard.similar_documents(docs).select("component_id").distinct().count()
    assert found == 20
    assert left[0] <= 3  # those of the step just done may stay until the next release


def test_similar_sets_share_a_signature():
    rng, ends = np.random.default_rng(2), jaccard.band_ends()
    for size in [*range(1, 80), 200, 1000] * 6:
        for removed in {0, size // 9, size // 5}:
            added = max(0, int((size - removed) / 0.8 - size))
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            b = np.concatenate([a[removed:], rng.integers(0, 1 << 63, added, dtype=np.uint64)])
            if len(b) and (added or removed) and jaccard.similar(a, b):
                assert set(jaccard.signatures(a, ends)) & set(jaccard.signatures(b, ends)), (size, removed, added)
                apart = np.bitwise_count((jaccard.parity_sketch(a) ^ jaccard.parity_sketch(b)).view(np.uint64)).sum()
                assert apart <= added + removed


# ---------------------------------------------------------------- phrases


def _ranking(rows, top, least):
    grams, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                grams[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in grams.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in chosen.items():
            inner = [q for q in chosen if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * chosen[q] >= 80 * a for q in inner):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


def test_phrases_match_counts_of_all_ngrams(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["The", "of", "Zürich", "big", "red", "house", "a b", "x\x1cy", " ", "\x00"]
    rows = [("en", None), ("en", ""), (None, "Only. One"), ("de", " \t\n.,")]
    rows += [(rng.choice(["en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(60)))
             for _ in range(120)]
    rows += [("en", "new york city " * 40)] * 2
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("rank", F.lit("clashes"))
    for top, least, segment in ((2000, 30, 1 << 22), (7, 5, 50)):
        monkeypatch.setattr(phrases, "SEGMENT_BYTES", segment)
        got = [tuple(r) for r in phrases.collocations(docs, top, least).collect()]
        assert sorted(got) == sorted(_ranking(rows, top, least))
    assert phrases.collocations(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- conversation repair


def _repair(rows):
    """Cheapest repair of (role, text) rows by trying every edit, cheapest and least letters first."""
    import heapq

    faults, seen = [], set()
    for role, text in rows:
        last = text.rstrip(WS)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        if i == len(rows) and state in ("", "a"):
            return faults, cost, letters, "\n".join(out)
        done.add((i, state))
        nxt = after[state]
        heapq.heappush(heap, (cost + 3, letters + "I", i, nxt, (*out, names[nxt] + ":")))
        if i < len(rows):
            (role, text), extra = rows[i], 3 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, state, out))
            if faults[i] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", i + 1, nxt, (*out, f"{names[nxt]}:{text}")))
                if role[:1] == nxt or role[:1] == "s" and state == "":
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("held", [dialogue.HELD_BYTES, 64])
def test_repairs_are_the_cheapest(spark, monkeypatch, held):
    monkeypatch.setattr(dialogue, "HELD_BYTES", held)
    rng, told = random.Random(held), []
    for conv in range(250):  # made-up conversations with every kind of fault
        for turn in range(rng.randrange(1, 9)):
            if rng.random() < 0.85:
                told.append((conv, turn if rng.random() < 0.95 else None, rng.choice(["user", "assistant", "user", "assistant", "system", " "]),
                             rng.choice(["Yes.", "no", " ", "Why? ", f"t{turn}!", "ends "])))
    rng.shuffle(told)
    turns = spark.createDataFrame(told, "conv_id long, turn long, role string, text string").withColumn("edit", F.lit(1))
    got = {r["conv_id"]: r for r in dialogue.repair_report(turns).collect()}
    edits = defaultdict(list)
    for r in dialogue.repaired_turns(turns).orderBy("conv_id", "place").collect():
        edits[r["conv_id"]].append(r)
    by_conv = defaultdict(list)
    for conv, turn, role, text in sorted(told, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        by_conv[conv].append((turn, role, text))
    assert got.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        faults, cost, letters, text = _repair([r[1:] for r in rows])
        numbers = [t for t, _, _ in rows if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        want = (conv, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[conv]) == want
        assert "".join(r["edit"] for r in edits[conv]) == letters
        assert "\n".join(f"{r['role']}:{r['text']}" for r in edits[conv] if r["edit"] != "D") == text
    assert dialogue.repair_report(turns.limit(0)).count() == 0
