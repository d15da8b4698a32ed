"""Files parsed in blocks give the rows that they give when parsed whole."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from conftest import make_files
from test_fixture_files import TALL, WIDE
from chargegrid.sources import large_files as LF
from chargegrid.sources import price_files as PF


def _odd_csv(seed: int, delimiter: str = ",") -> bytes:
    """Made-up text with quoted line breaks, doubled, stray and unclosed quotes, and blank lines."""
    rng = random.Random(seed)
    cells = ['a', '', 'é', '"x\ny"', '"one ""two"""', '5" pipe', '""', '"\n\n"', '"a"b', ' "c"', f'"{delimiter}\r\n"', '"' + 'long\n' * 30 + '"', 'x""']
    lines = [delimiter.join(rng.choice(cells) for _ in range(rng.randrange(5))) for _ in range(60)]
    return "".join(line + rng.choice(["\n", "\r\n", "\n\n", "\r"]) for line in lines).encode() + rng.choice([b"", b'"never closed\n' * 9, b"end"])


@pytest.mark.parametrize("block_bytes", [1, 40, 700])
def test_blocks_give_the_same_records(spark, block_bytes):
    files = [(f"/l/{n}.csv", _odd_csv(n, ",;"[n % 2])) for n in range(25)]
    files += [("/l/wide.csv", WIDE), ("/l/bom.csv", b"\xef\xbb\xbf" + TALL), ("/l/empty.csv", b""), ("/l/latin.csv", "é,ü\n".encode("latin-1") * 50)]
    listing = PF.profile_dialect(make_files(spark, files))

    def rows(records):
        return sorted(((r["path"], r["width"] != -1, r["record_no"] is None, r["record_no"] or 0, r["kept_no"], r["cells"], r["width"]) for r in records.collect()), key=repr)

    whole = [r for r in rows(PF.parse_records(listing)) if r[0] != "/l/empty.csv"]
    assert rows(LF.parse_large(listing, block_bytes)) == whole


def test_only_large_files_are_cut(spark):
    files = make_files(spark, [("/l/wide.csv", WIDE), ("/l/tall.csv", TALL * 3)])
    want = {(r["path"], r["record_no"], tuple(r["cells"])) for r in PF.scan_csv(files).collect()}
    for size in (len(WIDE), 10**6):
        assert {(r["path"], r["record_no"], tuple(r["cells"])) for r in PF.positional(LF.all_records(files, size)).collect()} == want


def test_parser_holds_one_file_at_a_time():
    size = 1 << 20
    files = [{"path": f"/l/{n}.csv", "content": b"a,b\n" * (size // 4), "encoding": "utf-8", "has_bom": False, "delimiter": ","} for n in range(30)]
    batch = pa.RecordBatch.from_pylist(files)
    files.clear()
    tracemalloc.start()
    records = sum(len(b) for b in PF._parse_batches([batch], 3, None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert records == 30 * 4  # each file's dialect and three records
    assert peak < 8 * size
