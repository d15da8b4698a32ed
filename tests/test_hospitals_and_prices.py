"""Typed charges, price checks, hospitals, header boundaries and backfills, on tables made up here
and against brute-force versions on the odd tables."""

import os
from collections import Counter, defaultdict
from conftest import make_files, read_table
from test_fixture_files import PREFIXES, TALL, WIDE
from chargegrid.operators import hospitals as HO
from chargegrid.operators import typed as TY
from chargegrid.plans import jobs
from chargegrid.plans.corpus import Corpus
from chargegrid.schemas import  META_COLUMNS


def test_price_checks_name_what_fails(spark):
    schema = "source_file string, code string, code_type string, payer_match string, standard_charge_min double, standard_charge_max double, " \
             "standard_charge_negotiated_dollar double, standard_charge_discounted_cash double, standard_charge_gross double"
    typed = spark.createDataFrame([(None, "1", "CPT", "A", 9.0, 8.0, 8.5, 1.0, 1.0), ("f", "1", "CPT", "A", 1.0, None, 2.0, 3.0, 2.0), ("f", "1", "CPT", "A", None, None, None, 0.0, None)], schema)
    assert [r["failed_checks"] for r in TY.contradicting_rows(typed).orderBy("source_file").collect()] == [["min_above_max", "rate_below_min", "rate_above_max"], ["cash_above_gross"]]
    assert {tuple(r) for r in TY.charge_consistency(typed).collect()} == {
        (None, "min_above_max", 1, 1), (None, "rate_below_min", 1, 1), (None, "rate_above_max", 1, 1), (None, "cash_above_gross", 1, 0),
        ("f", "rate_below_min", 1, 0), ("f", "cash_above_gross", 1, 1)}
    assert [tuple(r) for r in TY.cash_price_advantage(typed).collect()] == [("1", "A", 2, 1, 7.5)]


# ---------------------------------------------------------------- hospitals


def _directory(rows):
    """One tuple for each hospital, by comparing rows until nothing changes."""
    def text(r, k):
        return (r[k] or "").strip()

    rows = [dict(zip(META_COLUMNS, r)) for r in {tuple(r[c] for c in META_COLUMNS) for r in rows}]
    rows = [r for r in rows if any(text(r, c) for c in HO.DIRECTORY_FIELDS)]
    part, keys = list(range(len(rows))), defaultdict(list)
    for i, r in enumerate(rows):
        address, licence, place = (text(r, k).lower() for k in ("hospital_address", "license_number", "hospital_location"))
        for key in ([("a", address)] if address else []) + ([("l", licence, place)] if licence and place else []):
            keys[key].append(i)
    changed = True
    while changed:
        changed = False
        for members in keys.values():
            least = min(part[i] for i in members)
            for i in members:
                changed |= part[i] != least
                part[i] = least
    groups = defaultdict(list)
    for i, p in enumerate(part):
        groups[p].append(rows[i])
    out = []
    for members in groups.values():
        best = []
        for c in HO.DIRECTORY_FIELDS:
            counts = Counter(text(r, c) for r in members if text(r, c))
            best.append(min(((-n, v) for v, n in counts.items()), default=(0, None))[1])
        out.append((*best, len(members), len({text(r, "source_file").lower() for r in members} - {""})))
    return Counter(out)


def test_directory_matches_brute(spark, data_root):
    for folder in ("odd", "sf0.1"):
        folder = os.path.join(data_root, folder)
        assert Counter(tuple(r) for r in jobs.hospital_directory(spark, folder).collect()) == _directory(read_table(folder, "hospital_meta"))


def test_hospitals_link_through_other_rows(spark):
    # A chain: the first and third row share nothing; and one address with many rows.
    rows = [("A", None, None, "Tampa", "1 Bay St", None, "a.csv"), ("B", None, None, "tampa ", " 1 BAY ST", "07", "b.csv"), ("C", None, None, "Tampa", None, "07", "A.csv "),
            ("D", None, None, None, None, "07", None), (" ", "2025", "2", "", None, None, "x.csv")]
    rows += [("Hot", str(i), None, f"Town {i}", "2 Main St", "1", "hot.csv") for i in range(300)]
    meta = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in META_COLUMNS))
    got = Counter(tuple(r) for r in HO.hospital_directory(meta).collect())
    assert got == Counter([("A", "Tampa", "1 BAY ST", "07", 3, 2), ("D", None, None, "07", 1, 0), ("Hot", "Town 0", "2 Main St", "1", 300, 1)])
    assert HO.hospital_directory(meta.limit(0)).count() == 0


def test_comparison_has_exact_medians_and_ignores_copies(spark):
    def file(name, place, rates):
        head = f"hospital_name,version,hospital_location\n{name},2,{place}\ndescription,code|1,code|1|type,payer_name,standard_charge|negotiated_dollar\n"
        return (head + "".join(f"x,{c},CPT,P,{r}\n" for c, r in rates)).encode()

    a = file("A", "T", [("1", 9), ("1", "$1"), ("1", 9), ("1", 4), ("1", "n/a"), ("", 3)])
    files = [("/x/s.csv", a), ("/y/s.csv", file("B", "", [("1", 4), ("2", 7)])), ("/z/s.csv", file("", "T", [("1", 1)])), ("/z/t.csv", file("C", "T", [("1", 5)]))]

    def compare(files):
        listing = make_files(spark, files)
        with Corpus(spark, listing.join(HO.one_file_per_content(listing), "path", "left_semi"), PREFIXES) as c:
            return {tuple(r) for r in HO.hospital_price_comparison(c.ingest_charges(keep_path=True), c.metadata()).collect()}

    want = {("1", "A", "T", 4, 1.0, 4.0, 9.0, 1), ("1", "B", None, 1, 4.0, 4.0, 4.0, 1), ("1", "C", "T", 1, 5.0, 5.0, 5.0, 3), ("2", "B", None, 1, 7.0, 7.0, 7.0, 1)}
    assert compare(files) == want == compare([*files, ("/copy/other.csv", a)])


# ---------------------------------------------------------------- loads


def test_headers_keep_payer_and_plan_apart(spark):
    head = b"\n".join(WIDE.split(b"\n")[:2])
    header = (b"description,code|1,code|1|type,standard_charge|a  B|c|negotiated_dollar,Standard_Charge|A|b||c|negotiated_dollar,estimated_amount|a b|C,"
              b"standard_charge_methodology : aetna ppo,standard_charge||z|negotiated_dollar")
    files = make_files(spark, [("/l/w.csv", head + b"\n" + header + b"\nx,1,CPT,10,20,30,fee,40\n"), ("/l/t.csv", TALL)])

    def rows(**options):
        got = Corpus(spark, files, PREFIXES, **options).load_charges().select("source_file", "payer_name", "plan_name", "standard_charge_negotiated_dollar", "estimated_amount")
        return Counter(tuple(r) for r in got.collect())

    default, kept = rows(), rows(header_boundary=True)
    assert Counter(r for r in kept.elements() if r[0] == "w.csv") == Counter([
        ("w.csv", "a b", "c", "10", "30"), ("w.csv", "a", "b c", "20", None), ("w.csv", "aetna", "ppo", None, None), ("w.csv", None, "z", "40", None)])
    assert {r[1:3] for r in default if r[0] == "w.csv"} == {("a", "b c"), ("aetna", "ppo"), ("z", None)}
    assert [r for r in default.elements() if r[0] == "t.csv"] == [r for r in kept.elements() if r[0] == "t.csv"]
