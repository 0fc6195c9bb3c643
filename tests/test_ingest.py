"""Raw export lines: the Spark parser against a plain-Python parser, and lines built here."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from conftest import frame_rows
from lapsekit.config import EXPORT_FIELDS, NULL_TOKENS
from lapsekit.queries.ingest import ingest_lines, read_ledger
from lapsekit.queries.quality import rejected_lines
from lapsekit.session import new_table_path
from lapsekit.sources.ledger import HEADER, parse_export_lines

RECORD_COLUMNS = list(EXPORT_FIELDS[:-1])


def py_date(text):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", text):
        raise ValueError(text)
    d, m, y = (int(p) for p in text.split("/"))
    return dt.date(y + (1900 if y >= 69 else 2000), m, d)


def py_number(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    return float(text)


def py_key(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -2**63 <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def py_parse(line_no, line):
    """One line as (record, reason): the record is None when the line is rejected or skipped."""
    if line == HEADER or line.strip(" ") == "":
        return None, None
    parts = line.split(";")
    if len(parts) > len(EXPORT_FIELDS):
        return None, "more than 12 fields"
    fields = [p if p not in NULL_TOKENS else None for p in parts]
    fields += [None] * (len(EXPORT_FIELDS) - len(fields))
    record = dict(zip(EXPORT_FIELDS, fields))
    parsers = {"customer_key": py_key, "registration_date": py_date, "transaction_date": py_date,
               **{n: py_number for n in ("bet_nb", "bet_amount", "deposit_nb", "deposit_amount")}}
    for name, parse in parsers.items():
        if record[name] is not None:
            try:
                record[name] = parse(record[name])
            except ValueError:
                return None, f"unreadable {name}"
    return {"line_no": line_no, **{c: record[c] for c in RECORD_COLUMNS}}, None


def brute_force(lines: pd.DataFrame):
    records, rejected = [], []
    for line_no, line in zip(lines["line_no"], lines["line"]):
        record, reason = py_parse(line_no, line)
        if record is not None:
            records.append(record)
        elif reason is not None:
            rejected.append((line_no, line, reason))
    return pd.DataFrame(records, columns=["line_no", *RECORD_COLUMNS]), rejected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parser_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/ledger_lines.parquet")
    records, rejected = parse_export_lines(lines)
    want_records, want_rejected = brute_force(lines.toPandas())
    assert frame_rows(records.toPandas()) == frame_rows(want_records)
    assert sorted(map(tuple, rejected.collect())) == sorted(want_rejected)


def test_made_up_lines(spark):
    # Made-up export lines covering each kind of dirt.
    good = "7;1/2/19;1980;F;10;3/2/19;2;10.5;-1,5E-05;0;0;seg"
    lines = [
        (0, HEADER),
        (1, good),
        (2, "7;1/2/19;1980;F;10;4/2/19;1;3.0"),              # short: trailing fields missing
        (3, good + ";extra"),                               # more than twelve fields
        (4, ""),                                            # blank
        (5, "7;31/02/19;1980;F;10;3/2/19;2;10.5;x;0;0;"),   # impossible date
        (6, "7;2019-04-01;1980;F;10;3/2/19;2;10.5;x;0;0;"), # foreign date
        (7, "seven;1/2/19;1980;F;10;3/2/19;2;10.5;x;0;0;"), # key not a number
        (8, "7;1/2/19;1980;F;10;3/2/19;2;12,50;x;0;0;"),    # decimal comma
        (9, "7;1/2/19;1980;F;10;3/2/19;NaN;1.5E-05;x;nan;;"),  # null tokens and exponent
        (10, good),                                         # repeated line
        (11, "   "),                                        # blank
        (12, "7;1/2/19; 1980 ;NA;10;3/2/19;2;3..0;x;0;0;"), # malformed amount, text untrimmed
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    records, rejected = parse_export_lines(df)
    got = {r["line_no"]: r for r in records.collect()}
    assert sorted(got) == [1, 2, 9, 10]
    assert got[1]["registration_date"] == dt.date(2019, 2, 1)
    assert got[1]["profit_loss"] == "-1,5E-05"
    assert got[2]["profit_loss"] is None and got[2]["deposit_amount"] is None
    assert got[9]["bet_nb"] is None and got[9]["bet_amount"] == 1.5e-05
    assert got[9]["deposit_nb"] is None and got[9]["deposit_amount"] is None
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {3: "more than 12 fields", 5: "unreadable registration_date",
                       6: "unreadable registration_date", 7: "unreadable customer_key",
                       8: "unreadable bet_amount", 12: "unreadable bet_amount"}


def test_ingest_writes_records_and_quarantine(spark, small):
    lines = spark.read.parquet(f"{small}/ledger_lines.parquet")
    records, rejected = ingest_lines(lines, new_table_path(spark, "ingest_test"))
    want_records, want_rejected = brute_force(lines.toPandas())
    assert frame_rows(records.toPandas()) == frame_rows(want_records)
    assert sorted(map(tuple, rejected.collect())) == sorted(want_rejected)
    assert read_ledger(spark, small).columns == ["line_no", *RECORD_COLUMNS]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejected_lines_job(spark, request, which):
    folder = request.getfixturevalue(which)
    _, want_rejected = brute_force(spark.read.parquet(f"{folder}/ledger_lines.parquet").toPandas())
    got = rejected_lines(spark, folder)
    assert got.columns == ["line_no", "line", "reason"]
    assert sorted(map(tuple, got.collect())) == sorted(want_rejected)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_files_keep_exact_positions(spark, request, tmp_path, which):
    from lapsekit.sources.ledger import export_lines_from_files, read_export_files

    folder = request.getfixturevalue(which)
    table = spark.read.parquet(f"{folder}/ledger_lines.parquet").toPandas().sort_values("line_no")
    lines = [line for line in table["line"] if line != HEADER]
    # Three export files, each starting with a header line.
    cuts = [0, len(lines) // 3, 2 * len(lines) // 3, len(lines)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        with open(tmp_path / f"export_{i}.csv", "w", newline="\n") as f:
            f.write("\n".join([HEADER, *lines[a:b]]) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = export_lines_from_files(spark, str(tmp_path)).toPandas().sort_values("line_no")
        assert got["line_no"].tolist() == list(range(1, len(lines) + 1))
        assert got["line"].tolist() == lines
        records, rejected = read_export_files(spark, str(tmp_path))
        numbered = pd.DataFrame({"line_no": range(1, len(lines) + 1), "line": lines})
        want_records, want_rejected = brute_force(numbered)
        assert frame_rows(records.toPandas()) == frame_rows(want_records)
        assert sorted(map(tuple, rejected.collect())) == sorted(want_rejected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
