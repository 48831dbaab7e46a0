"""SQL dump loading agrees with a small independent statement reader."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest

from martwright import schemas
from martwright.sources import dumps

_HEAD = re.compile(r"INSERT INTO (\w+)\s*\(([^()]*)\)\s*VALUES\s*\(")


def _read_values(text: str):
    """Tokenise a value tuple body character by character; None when malformed."""
    values, i, n = [], 0, len(text)
    while True:
        while i < n and text[i] == " ":
            i += 1
        if i < n and text[i] == "'":
            j, out = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == "'":
                    if j + 1 < n and text[j + 1] == "'":
                        out.append("'")
                        j += 2
                        continue
                    break
                out.append(text[j])
                j += 1
            values.append(("s", "".join(out)))
            i = j + 1
        else:
            m = re.match(r"NULL|-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?", text[i:])
            if not m:
                return None
            values.append(("n", m.group(0)))
            i += m.end()
        while i < n and text[i] == " ":
            i += 1
        if i < n and text[i] == ",":
            i += 1
            continue
        return values if text[i:] == ");" else None


def statement_by_hand(line: str):
    m = _HEAD.match(line)
    if not m:
        return None
    cols = [c.strip().lower() for c in m.group(2).split(",")]
    values = _read_values(line[m.end():])
    if values is None or len(values) != len(cols) or not all(re.fullmatch(r"\w+", c) for c in cols):
        return None
    return m.group(1), cols, values


def _typed(table, cols, values):
    row = {}
    for field in table.struct.fields:
        if field.name not in cols:
            row[field.name] = table.defaults.get(field.name)
            continue
        kind, raw = values[cols.index(field.name)]
        if kind == "n" and raw == "NULL":
            row[field.name] = None
        elif field.dataType.typeName() == "string":
            row[field.name] = raw if kind == "s" else (raw.lstrip("0") or "0")
        elif field.dataType.typeName() == "timestamp_ntz":
            row[field.name] = datetime.fromisoformat(raw.rstrip("Z"))
        elif field.dataType.typeName() in ("long", "integer"):
            row[field.name] = int(raw)
        else:
            row[field.name] = float(raw)
    return row


def load_by_hand(lines, table):
    best = {}
    for line in sorted(lines, key=lambda r: r.line_no):
        if line.dump_file != f"{table.name}.sql":
            continue
        parsed = statement_by_hand(line.line)
        if parsed is None or parsed[0] != table.name:
            continue
        row = _typed(table, parsed[1], parsed[2])
        if row["id"] is not None and row["id"] not in best:
            best[row["id"]] = row
    return best


@pytest.mark.parametrize("table", [schemas.PRODUCTS, schemas.REVIEWS])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_load_matches_reader_by_hand(spark, request, table, folder):
    lines_df = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "dump_lines.parquet"))
    expected = load_by_hand(lines_df.collect(), table)
    got = {r["id"]: r.asDict() for r in dumps.load_dump(lines_df, table).rows.collect()}
    assert got == expected


def test_bad_lines_match_reader_by_hand(spark, odd_dir):
    lines_df = spark.read.parquet(os.path.join(odd_dir, "dump_lines.parquet"))
    expected = set()
    for line in lines_df.collect():
        parsed = statement_by_hand(line.line)
        if parsed is None or parsed[0] not in ("products", "reviews"):
            expected.add(line.line_id)
    assert {r.line_id for r in dumps.bad_dump_lines(lines_df).collect()} == expected


# Statements below are made up for the test.
LINES = [
    (1, "products.sql", 1, "INSERT INTO products (id, title, vendor, ean, created_at) VALUES (10,'It''s, fine','A, B and C',0123,'2020-01-02T03:04:05.678Z');"),
    (2, "products.sql", 2, "INSERT INTO products (title, id, price, quantity, ean) VALUES ('Second',11,12.5,7,'0042');"),
    (3, "products.sql", 3, "INSERT INTO products (id, title) VALUES (10,'repeat of ten');"),
    (4, "products.sql", 4, "-- a comment"),
    (5, "products.sql", 5, ""),
    (6, "products.sql", 6, "INSERT INTO products (id, title) VALUES (12,'cut off"),
    (7, "products.sql", 7, "INSERT INTO products (id, title) VALUES (13,'a'),(14,'b');"),
    (8, "products.sql", 8, "INSERT INTO products (id, title) VALUES (NULL,'no key');"),
    (9, "products.sql", 9, "INSERT INTO products (id, title) VALUES (15);"),
    (10, "products.sql", 10, "INSERT INTO products (id, title) VALUES (16,NULL);"),
    (11, "products.sql", 11, "INSERT INTO products (id, title) VALUES (10,'repeat of ten');"),
]


def test_hand_written_lines(spark):
    lines_df = spark.createDataFrame(LINES, "line_id long, dump_file string, line_no long, line string")
    load = dumps.load_dump(lines_df, schemas.PRODUCTS)
    rows = {r.id: r for r in load.rows.collect()}
    assert sorted(rows) == [10, 11, 16]
    assert rows[10].title == "It's, fine" and rows[10].vendor == "A, B and C"
    assert rows[10].ean == "123" and rows[11].ean == "0042"
    assert rows[10].created_at == datetime(2020, 1, 2, 3, 4, 5, 678000)
    assert rows[10].quantity == 5000 and rows[11].quantity == 7 and rows[11].price == 12.5
    assert rows[16].title is None
    bad = {r.line_id for r in dumps.bad_dump_lines(lines_df).collect()}
    assert bad == {4, 5, 6, 7, 9}
    assert {r.line_id: r.reason for r in load.quarantine.collect()} == {**{i: "malformed" for i in (4, 5, 6, 7, 9)}, 8: "no id"}
    assert sorted((r.line_id, r.id, r.kept_line_no) for r in load.rejected_ids.collect()) == [(3, 10, 1), (11, 10, 1)]
    keys = {(r.table_name, r.id): r.occurrences for r in dumps.check_dump_keys(lines_df, [schemas.PRODUCTS]).collect()}
    assert keys == {("products", 10): 3, ("products", None): 1}


def test_one_load_stores_rows_quarantine_and_rejected_ids(spark, scratch, caplog):
    lines_df = spark.createDataFrame(LINES, "line_id long, dump_file string, line_no long, line string")
    dumps.store_dump(lines_df, schemas.PRODUCTS, f"{scratch}/products")
    part = lambda name: spark.read.parquet(f"{scratch}/products/{name}").collect()
    assert sorted(r.id for r in part("rows")) == [10, 11, 16]
    assert sorted(r.line_id for r in part("quarantine")) == [4, 5, 6, 7, 8, 9]
    assert sorted((r.line_id, r.kept_line_no) for r in part("rejected_ids")) == [(3, 1), (11, 1)]
    assert "6 lines quarantined, 2 repeated ids rejected" in caplog.text


def test_quarantine_and_rejects_account_for_every_line(spark, odd_dir):
    lines_df = spark.read.parquet(os.path.join(odd_dir, "dump_lines.parquet"))
    for table in (schemas.PRODUCTS, schemas.REVIEWS):
        mine = lines_df.filter(lines_df.dump_file == f"{table.name}.sql")
        load = dumps.load_dump(lines_df, table)
        loaded, quarantined, rejected = load.rows.count(), load.quarantine.count(), load.rejected_ids.count()
        assert loaded + quarantined + rejected == mine.count()


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return "'" + value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def test_products_round_trip_through_insert_lines(spark, odd_dir):
    products = spark.read.parquet(os.path.join(odd_dir, "shop_products.parquet"))
    original = {r.id: r.asDict() for r in products.collect()}
    columns = list(schemas.PRODUCTS.columns)
    lines = []
    for n, (key, row) in enumerate(sorted(original.items()), start=1):
        order = columns[::-1] if n % 2 else columns
        values = ",".join(_sql_literal(row[c]) for c in order)
        lines.append((n, "products.sql", n, f"INSERT INTO products ({', '.join(order)}) VALUES ({values});"))
    lines_df = spark.createDataFrame(lines, "line_id long, dump_file string, line_no long, line string")
    load = dumps.load_dump(lines_df, schemas.PRODUCTS)
    assert load.quarantine.count() == 0
    assert {r.id: r.asDict() for r in load.rows.collect()} == original


def test_reviews_round_trip_with_white_space_in_bodies(spark, odd_dir):
    reviews = spark.read.parquet(os.path.join(odd_dir, "shop_reviews.parquet"))
    original = {r.id: r.asDict() for r in reviews.collect()}
    columns = list(schemas.REVIEWS.columns)
    lines = [
        (n, "reviews.sql", n, f"INSERT INTO reviews({','.join(columns)}) VALUES ({','.join(_sql_literal(row[c]) for c in columns)});")
        for n, (key, row) in enumerate(sorted(original.items()), start=1)
    ]
    lines_df = spark.createDataFrame(lines, "line_id long, dump_file string, line_no long, line string")
    load = dumps.load_dump(lines_df, schemas.REVIEWS)
    assert load.quarantine.count() == 0
    assert {r.id: r.asDict() for r in load.rows.collect()} == original
