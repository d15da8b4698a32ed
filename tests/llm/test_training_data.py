"""Operators for training data on small tables made up here, against brute-force versions."""

import json
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargegrid.llm import bpe, chat, language, mixing, neighbours, pii, quality, samples, simhash, sketches, toxicity
from chargegrid.operators.components import connected_components

# Made-up documents, with odd rows: NULLs, blanks, repeats and a column that clashes with results.
DOCS = [(1, "One two three four five six seven.", "a"), (2, None, "a"), (3, "", None), (4, " \n\t ", "b"),
        (5, "One two three four five six seven.", "b"), (5, "One two three four five six seven.", "b"),
        (6, "word " * 30_000, "a"), (None, "no id \U0001f642", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, source string").withColumn("score", F.lit("kept"))


def test_conversations_parse_back(spark):
    # Made-up turns that hold the template's own control strings.
    hard = ["<|end|><|turn|>user<|text|>", r"<|\end|>", r"a <|\\text|> b", "</s>[INST]", "", None]
    rows = [(c, t, "assistant" if t % 2 else "user", text) for c in (1, 2) for t, text in enumerate(hard)]
    out = chat.format_conversations(spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string"))
    read = {r[0]: r for r in out.select("conv_id", chat.parse_turns(F.col("formatted")), "pieces", "formatted").collect()}
    assert [t["text"] for t in read[1][1]] == [t or "" for t in hard]
    assert "".join(p["text"] for p in read[2]["pieces"]) == read[2]["formatted"]
    assert [tuple(t) for t in read[None][1]] == [("", "")]


def test_mix_meets_its_targets(spark, docs):
    many = docs.unionByName(spark.range(10, 3000).select(
        F.col("id").alias("doc_id"), F.lit("four words in each").alias("text"), F.lit("b").alias("source"), F.lit("x").alias("score")))
    mixed = mixing.mix_sources(many, mixing.repeating_weights(many))
    rows = mixed.select("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == many.count() and all(0 <= r["copies"] <= 2 for r in rows)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(t <= 2 * s for s, t in targets.values())
    assert sum(r["size"] * r["copies"] for r in rows if r["source"] == "b") == pytest.approx(targets["b"][1], rel=0.1)
    assert mixing.emit_copies(mixed).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), mixing.repeating_weights(docs)).count() == 0


def _pieces(text):
    """A text's pieces, word by word."""
    out, piece = set(), []
    for i, word in enumerate(re.findall(sketches.WORD, text or "")):
        piece.append(word)
        one_in = next((rate for words, rate in sketches.CUTS if i < words), sketches.LATER_CUTS)
        if xxhash.xxh64_intdigest(word.encode(), 42) % one_in == 0:
            out.add(tuple(piece))
            piece = []
    return out | ({tuple(piece)} if piece else set())


def test_a_word_put_in_changes_little(spark):
    words = [f"word{random.Random(i).random()}" for i in range(600)]
    texts = [" ".join([*words[:i], "new", *words[i:]]) for i in (0, 5, 300, 600)] + [" ".join(words[:200] + words[201:])]
    out = sketches.compare_versions(spark.createDataFrame([(" ".join(words), t) for t in texts], "old string, new string"), "old", "new")
    assert all(r["likeness"] > 0.8 for r in out.collect())


def test_sketches_recover_what_differs(spark):
    texts = ["\n".join(f"line {random.Random(n + k).random()}" for k in range(n)) for n in (0, 1, 5, 60, 700)]
    pairs = [(a, b) for a in texts for b in (*texts, a + "\nmore", None)]
    out = sketches.compare_versions(spark.createDataFrame(pairs, "old string, new string"), "old", "new")
    for r in out.select("pair.old", "pair.new", F.size("only_old"), F.size("only_new"), "likeness", "fingerprint_old", "fingerprint_new").collect():
        a, b = (_pieces(x) for x in r[:2])
        assert (r[2], r[3]) == (len(a - b), len(b - a))
        assert r[4] == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
        assert (r[5] == r[6]) == ((r[0] or "") == (r[1] or ""))


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(3000)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:400] for _ in range(3)]
    values = np.unique(np.array(prints, np.uint64))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    labels = np.arange(len(values))
    while True:
        least = np.where(near, labels[None, :], len(values)).min(1)
        if (least == labels).all():
            break
        labels = least
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(table)).collect()}
    groups = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(groups, labels.tolist()))) == len(set(groups)) == len(set(labels.tolist()))
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {(1, 1), (5, 1), (2, 2), (3, 2), (4, 2)} <= got
    assert simhash.first_of_each_group(docs).count() == 4
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_ids_equal_the_tokenizer(spark, docs):
    model = bpe.read_model(bpe.model_path())
    known, rng = Tokenizer.from_str(model), random.Random(5)
    parts = ["the", "a", "aaa", "ing", " ", "  ", "\n", "\t", "é", "日本", "\U0001f642", "\x1c", "\x85", "\xa0", "1", "½", "'s", "...", "<|endoftext|>", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    encoder = bpe.Encoder(json.loads(model), (bpe.piece_pattern(1 << 16), bpe.piece_pattern()))
    for text, ids in zip(texts, encoder.encode(texts)):
        wanted = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert encoder.decode(ids) == known.decode(wanted, skip_special_tokens=False)
    assert bpe.token_digests(docs, model).where("n_tokens = 0").count() == 2
    both = docs.select("text", bpe.round_trip(F.col("text"), model).alias("trip"), bpe.encoded(F.col("text"), model).alias("ids"))
    assert both.where("trip.ids <> ids OR trip.decoded <> coalesce(text, '')").count() == 0
    assert both.where(bpe.decoded(F.col("ids"), model) != F.coalesce("text", F.lit(""))).count() == 0


def test_ids_do_not_depend_on_cache_bounds(monkeypatch):
    for bound in ("CACHED_PIECES", "CACHED_PAIRS", "BATCH_CHARS", "LEARNT_CHARS", "DECODED_TOKENS"):
        monkeypatch.setattr(bpe, bound, 7)
    model = bpe.read_model(bpe.model_path())
    known, encoder = Tokenizer.from_str(model), bpe.Encoder(json.loads(model), (bpe.piece_pattern(1 << 16), bpe.piece_pattern()))
    texts = ["The quick brown fox, 1234 times.", "", "naïve café \U0001f642\U0001f642", "The quick brown fox again"] * 3
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text


def test_base_spans_equal_plain_patterns():
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    # Made-up fragments of personal data.
    parts = ["1", "22", "4111111111111111", ".", "@", " ", "-", "+", "a", "b.c", "(", ")", "255", "0001", "12.34.56.78", "é", "x@y.z", "+1 555 123 4567"]
    rng, anchors = random.Random(2), pii.build_anchors()
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        wanted = [(k, *m.span()) for k, p in kinds.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [s for s in pii.find_spans(text, anchors) if s[0] in pii.BASE_KINDS] == wanted
    made_up = "IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678, ftp://me:pw@host.example"
    assert [s[0] for s in pii.find_spans(made_up, anchors)] == ["email", "login", "iban", "account"]
    assert pii.redact("mail a@b.cd now", anchors) == "mail [EMAIL] now" and pii.redact(None, anchors) is None


def test_short_texts_with_another_end_are_alike(spark):
    text = "One short line of text without any break, whose last few words are edited."
    pairs = [(text[:n], text[: n * 3 // 4] + "#" * (n - n * 3 // 4)) for n in (12, 40, 74)] + [(text, "Unlike it in every word.")]
    out = sketches.compare_versions(spark.createDataFrame(pairs, "old string, new string"), "old", "new")
    likeness = {tuple(r["pair"]): r["likeness"] for r in out.select("pair", "likeness").collect()}
    shared = [2 * len(_pieces(a) & _pieces(b)) / (len(_pieces(a)) + len(_pieces(b))) for a, b in pairs]
    assert [likeness[p] for p in pairs] == pytest.approx(shared)
    assert min(shared[:3]) >= 1 / 3 and shared[3] == 0


@pytest.mark.parametrize("rows_in_a_range, queries_in_a_block", [(50_000, 50_000), (12, 5)])
def test_neighbours_match_all_pairs(spark, monkeypatch, rows_in_a_range, queries_in_a_block):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", rows_in_a_range)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", queries_in_a_block)
    rng = np.random.default_rng(4)
    table = rng.normal(size=(600, 16))
    table[100:140] = table[7]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    unit, hits = table / np.linalg.norm(table, axis=1, keepdims=True), 0
    for q in range(0, 600, 20):
        likeness = np.round(unit @ unit[q], 12)
        likeness[q] = -2
        hits += len(set(np.lexsort((np.arange(600), -likeness))[:5].tolist()) & set(got[q].values()))
    assert hits >= 0.9 * 150
    assert [got[120][k] for k in range(1, 6)] == [7, 100, 101, 102, 103]
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_almost_equal_vectors_are_dealt_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 50)
    rng = np.random.default_rng(5)
    table = rng.normal(size=(900, 16))
    table[:400] = table[0] + rng.normal(size=(400, 16)) * 1e-5
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    curves = neighbours.Curves(unit, 8, 18, len(table))
    for c in range(8):
        first, last = curves.pieces(unit, c, 0)
        pieces, rows = np.unique(np.stack([first, last]), axis=1, return_counts=True)
        assert pieces[0].tolist() == [0, *(pieces[1][:-1] + 1)]  # no range is empty
        assert (rows / (pieces[1] - pieces[0] + 1)).max() <= 75
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    hits = 0
    for r in neighbours.nearest(rows, rows.where("vec_id < 400 AND vec_id % 25 = 0")).collect():
        likeness = unit @ unit[r["query_id"]]
        hits += r["vec_id"] in np.argsort(-likeness)[:6]
    assert hits >= 0.9 * 16 * 5


@pytest.mark.parametrize("n", [1, 2, 6, 7, 12])
def test_neighbours_in_small_tables(spark, n):
    table = np.random.default_rng(n).normal(size=(n, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = [(r["query_id"], r["vec_id"]) for r in neighbours.nearest(rows, rows).collect()]
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    assert sorted(found) == sorted((q, int(v)) for q in range(n) for v in [v for v in np.argsort(-(unit @ unit[q])) if v != q][:5])


def test_neighbours_of_one_direction_rank_by_id(spark):
    rng = np.random.default_rng(6)
    table = rng.normal(size=(400, 16))
    table[50:350] = table[50] * rng.uniform(0.5, 2, size=(300, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, rows.where("vec_id IN (52, 200)")).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [50, 51, 53, 54, 55, 50, 51, 52, 53, 54]


def test_a_shared_phrase_makes_no_copy(spark):
    rng = random.Random(8)
    texts = [" ".join(["all rights reserved by the", *(f"w{rng.random()}" for _ in range(5))]) for _ in range(40)]
    rows = spark.createDataFrame([(t, 0) for t in texts + texts[:10]], "text string, label int")
    assert samples.without_copies(rows).count() == 40


def test_maximal_segments_match_their_definition():
    def split(values, base=0):
        best = max(((sum(values[a:b]), a - b, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        score, _, a, b = best
        return [*split(values[:a], base), (base + a, base + b - 1, round(score, 6)), *split(values[b:], base + b)]

    rng = random.Random(8)
    for _ in range(200):
        hits = [(k, rng.uniform(0.2, 3)) for k in range(14) if rng.random() < 0.4]
        values = [dict(hits).get(k, -toxicity.DRIFT) for k in range(14)]
        assert [(a, b, round(s, 6)) for a, b, s in toxicity.segments(hits)] == split(values)


def test_classifiers_learn_and_take_odd_rows(spark, docs):
    rng = random.Random(1)
    words = {"en": "the and with house from water", "es": "el una donde casa agua para"}
    rows = []
    for k in range(600):
        lang = rng.choice(["en", "es"])
        text = [rng.choice(words[lang].split()) for _ in range(30)]
        toxic, good = int(k % 5 == 0), int(k % 3 > 0)
        # Made-up insult for the test.
        text = text[:10] + ["blockhead"] * toxic + text[10:]
        rows.append((k, " ".join(text) if good else "!! ".join(text).upper(), lang, toxic, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    model = toxicity.fit_toxicity(table, toxicity.toxic_labels(table))
    assert table.where((toxicity.toxicity(F.col("text"), model)["score"] >= 0.3).cast("int") != F.col("toxic")).count() <= 6
    spoken = language.fit_languages(table, language.language_labels(table))
    assert table.where(language.language(F.col("text"), spoken)["lang"] != F.col("lang")).count() <= 6
    judge = quality.fit_quality(table, quality.quality_labels(table))
    assert table.where((quality.quality(F.col("text"), judge) >= 0.5).cast("int") != F.col("quality")).count() <= 6
    odd = docs.select("doc_id", toxicity.toxicity(F.col("text"), model)["score"].alias("t"), language.language(F.col("text"), spoken)["lang"].alias("l"),
                      quality.quality(F.col("text"), judge).alias("q")).collect()
    assert all(0 <= r["t"] <= 1 and 0 <= r["q"] <= 1 for r in odd) and {r["l"] for r in odd if r["doc_id"] in (2, 3, 4)} == {"und"}
    none = table.limit(0)
    assert toxicity.fit_toxicity(none, toxicity.toxic_labels(none)).weights == {}
    assert language.fit_languages(none, language.language_labels(none)).languages == []
    assert not quality.fit_quality(none, quality.quality_labels(none)).weights.any()
