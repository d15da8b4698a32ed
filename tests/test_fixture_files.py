"""Golden cases on small files built here (made up for the tests; no real hospital data)."""

import pytest

from conftest import make_files
from chargegrid.plans.corpus import Corpus

WIDE = b"""hospital_name,last_updated_on,version,hospital_location,hospital_address,license_number|FL
Harbor General,2025-01-15,2.0.0,Tampa,"1 Bay St, Tampa",4401
description,code|1,code|1|type,code|2,code|2|type,billing_class,standard_charge|gross,standard_charge|Aetna|Gold PPO|negotiated_dollar,estimated_amount|Aetna|Gold PPO,standard_charge|Medical Mutual|HMO|negotiated_percentage,additional_generic_notes
Joint injection,20610,CPT,0510,RC,facility,"1,200.00",850,800,65%,x
Knee scope,0360,RC,29881,CPT,facility,,"4,100",,,
Hip,27130,CPT,,,facility,,,900,,
Gauze,A6402,HCPCS,,,facility,5,4,,,
Finger,26055,cpt,,,facility,700,,,,
,,,,,,,,,,
"""

TALL = b"""Facility Name,Last Updated,Schema Version,"City, State",Street Address,State License
Lake Clinic,1/2/2025,2.0.0,"Ocala, FL",9 Elm Rd,0077
description,code|1,code|1|type,modifiers,setting,drug_unit_of_measurement,drug_type_of_measurement,standard_charge|gross,standard_charge|discounted_cash,payer_name,plan_name,standard_charge|negotiated_dollar,standard_charge|negotiated_percentage,standard_charge|negotiated_algorithm,estimated_amount,standard_charge|methodology,standard_charge|min,standard_charge|max,additional_generic_notes
Trigger finger,26055,CPT,,outpatient,,,"$2,000",1500,UHC,Choice,900,,,N/A,fee schedule,800,1900,
No code,,CPT,,,,,0,,Cigna,None,,,,,,,,
No price,20600,CPT,,,,,%,,Aetna,PPO,,,,,,,,
"""

PREFIXES = [
    "aetna", "aetna better health", "cigna", "medica", "medicaid", "medicare", "uhc", "unitedhealthcare",
]

WIDE_EXPECTED = {
    ("Joint injection", "20610", "1200.00", "aetna", "gold ppo", "850", None, "800"),
    ("Joint injection", "20610", "1200.00", "medica", "l mutual hmo", None, "65", None),
    ("Knee scope", "29881", None, "aetna", "gold ppo", "4100", None, None),
}


def _charges(spark, files):
    c = Corpus(spark, make_files(spark, files), PREFIXES)
    cols = ["source_file", "description", "code", "standard_charge_gross", "payer_name", "plan_name",
            "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage", "estimated_amount"]
    return [tuple(r) for r in c.load_charges().select(*cols).collect()]


def test_wide_file_rows(spark):
    rows = _charges(spark, [("/l/a/wide.csv", WIDE)])
    assert {r[1:] for r in rows} == WIDE_EXPECTED
    assert len(rows) == 3


def test_tall_file_rows(spark):
    rows = _charges(spark, [("/l/a/tall.csv", TALL)])
    got = {(r[1], r[2], r[3], r[4], r[5], r[8]) for r in rows}
    assert got == {
        ("Trigger finger", "26055", "$2000", "UHC", "Choice", None),
        ("No code", None, "0", "Cigna", None, None),
    }


@pytest.mark.parametrize("variant", ["semicolon", "tab", "bom", "blank_first", "crlf", "cp1252"])
def test_dialects_do_not_change_rows(spark, variant):
    import csv
    import io

    text = WIDE.decode()
    if variant in ("semicolon", "tab"):
        delim = ";" if variant == "semicolon" else "\t"
        rows = list(csv.reader(io.StringIO(text)))
        out = io.StringIO()
        csv.writer(out, delimiter=delim, lineterminator="\n").writerows(rows)
        data = out.getvalue().encode()
    elif variant == "bom":
        data = b"\xef\xbb\xbf" + WIDE
    elif variant == "blank_first":
        data = b"\n" + WIDE
    elif variant == "crlf":
        data = WIDE.replace(b"\n", b"\r\n")
    else:
        data = WIDE.replace(b"Knee scope", "Knee scopé".encode("cp1252"))
    rows = _charges(spark, [("/l/a/wide.csv", data)])
    want = {r if variant != "cp1252" or r[0] != "Knee scope" else ("Knee scopé",) + r[1:] for r in WIDE_EXPECTED}
    assert {r[1:] for r in rows} == want


def test_gate_rules(spark):
    files = [
        ("/l/two_lines.csv", b"a,b,c\n1,2,3\n"),
        ("/l/numeric_third.csv", b"hospital_name,x\nA,B\n1,2,3\n4,5,6\n"),
        ("/l/no_preamble.csv", b"aa,bb,cc\ndd,ee,ff\ngg,hh,ii\njj,kk,ll\n"),
        ("/l/preamble_only.csv", WIDE.split(b"\n", 3)[0] + b"\n" + WIDE.split(b"\n", 3)[1] + b"\n" + WIDE.split(b"\n", 3)[2] + b"\n"),
        ("/l/empty.csv", b""),
        ("/l/wide.csv", WIDE),
    ]
    c = Corpus(spark, make_files(spark, files), PREFIXES)
    got = {r["path"]: (r["status"], r["reason"]) for r in c.gate.collect()}
    assert got == {
        "/l/two_lines.csv": ("rejected", "too few records"),
        "/l/numeric_third.csv": ("rejected", "header not header-like"),
        "/l/no_preamble.csv": ("rejected", "preamble not metadata-like"),
        "/l/preamble_only.csv": ("accepted", None),
        "/l/empty.csv": ("rejected", "too few records"),
        "/l/wide.csv": ("accepted", None),
    }


def test_ragged_rows_are_repaired(spark):
    data = b"hospital_name,version,license_number\nA,1,2\ndescription,code,setting\na,b,c,d\na\n"
    from chargegrid.operators import files as FO

    c = Corpus(spark, make_files(spark, [("/l/r.csv", data)]), PREFIXES)
    kept = c.accepted_kept()
    rows = FO.repair_ragged_rows(FO.strip_preamble(kept, c.accepted), FO.header_widths(kept, c.dialects))
    got = sorted((r["data_no"], tuple(r["cells"]), r["repaired"]) for r in rows.collect())
    assert got == [(0, ("a", "b", "c,d"), True), (1, ("a", None, None), True)]


def test_metadata_and_layouts(spark):
    c = Corpus(spark, make_files(spark, [("/l/wide.csv", WIDE), ("/l/tall.csv", TALL)]), PREFIXES)
    meta = {r["source_file"]: r for r in c.metadata().collect()}
    assert meta["tall.csv"]["license_number"] == "0077"
    assert meta["tall.csv"]["hospital_location"] == "Ocala, FL"
    assert meta["wide.csv"]["hospital_address"] == "1 Bay St, Tampa"
    layouts = {r["path"]: r["layout"] for r in c.classification().collect()}
    assert layouts == {"/l/wide.csv": "wide", "/l/tall.csv": "single_payer_multi_code"}


def test_quoted_newline_and_plus_in_name(spark):
    data = WIDE.replace(b"Knee scope", b'"Knee\nscope"')
    rows = _charges(spark, [("/l/a+b c.csv", data)])
    assert {r[0] for r in rows} == {"a+b c.csv"}
    assert ("Knee\nscope", "29881") in {(r[1], r[2]) for r in rows}


def test_text_past_the_profiled_head_is_kept(spark):
    accented = WIDE.replace(b"Finger", b"x" * 9000).replace(b"Hip", "Cl\xednica \xd1and\xfa".encode("cp1252"))
    accented = accented.replace(b"27130,CPT,,,facility,,,900,,", b"27130,CPT,,,facility,,850,900,,")
    assert "Cl\xednica \xd1and\xfa" in {r[1] for r in _charges(spark, [("/l/a/late.csv", accented)])}


def test_code_family_may_have_a_date_for_its_number(spark):
    odd = WIDE.replace(b"code|2,code|2|type", b"code|20250131123,code|20250131123|type")
    rows = _charges(spark, [("/l/a/odd.csv", odd), ("/l/a/wide.csv", WIDE)])
    assert {r[1:] for r in rows if r[0] == "wide.csv"} == WIDE_EXPECTED
    assert {r[1:] for r in rows if r[0] == "odd.csv"} == WIDE_EXPECTED
