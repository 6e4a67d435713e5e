import csv
import io
import re

from tallyflow.schemas import CONTACT_FIELDS, INT_FIELDS
from tallyflow.sources import landing
from tallyflow.sources.tables import read_table

# Made-up uploaded lines covering quoting, a byte-order mark, carriage returns and bad lines.
HEADER = ",".join(CONTACT_FIELDS)
GOOD = '34,"admin, senior","married",secondary,no,1200,yes,no,cellular,5,may,310,1,-1,0,unknown,yes'
QUOTES = '35,"say ""hi""",single,,no,+12,no,no,cellular,6,may,95,2,-1,0,"",no\r'
SHORT = "44,technician,married,tertiary,no,1990,no,no,unknown,28,jun,823,6,-1"
LOCALE = '50,"blue-collar","married","tertiary","no",1 234,50,"no","no","cellular",23,"may",9,1,-1,0,"unknown","no"'
WORD = "forty,services,married,secondary,no,10,no,no,cellular,1,may,9,1,-1,0,unknown,no"
HUGE = "41,services,married,secondary,no,99999999999,no,no,cellular,1,may,9,1,-1,0,unknown,no"
LINES = [("f1.csv", 1, "\ufeff" + HEADER), ("f1.csv", 2, GOOD), ("f1.csv", 3, QUOTES), ("f1.csv", 4, ""),
         ("f1.csv", 5, SHORT), ("f1.csv", 6, LOCALE), ("f2.csv", 1, HEADER), ("f2.csv", 2, WORD),
         ("f2.csv", 3, HUGE), ("f2.csv", 4, "   ")]


def test_records_and_reasons(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    good = {(r["file_name"], r["line_no"]): r for r in landing.landing_records(lines).collect()}
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in landing.landing_bad_lines(lines).collect()}
    assert set(good) == {("f1.csv", 2), ("f1.csv", 3)}
    assert good[("f1.csv", 2)]["job"] == "admin, senior"
    q = good[("f1.csv", 3)]
    assert q["job"] == 'say "hi"' and q["education"] is None and q["balance"] == 12 and q["poutcome"] == ""
    assert q["deposit"] == "no"
    assert bad == {("f1.csv", 5): "field_count", ("f1.csv", 6): "field_count", ("f2.csv", 2): "number_format",
                   ("f2.csv", 3): "number_format"}


def _brute(rows):
    """Brute-force judgement of landed lines with Python's csv module."""
    out_good, out_bad = {}, {}
    for file_name, line_no, line in rows:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        raw = re.findall(r',("(?:[^"]|"")*"(?=,|$)|[^,]*)', "," + text)
        if len(fields) != 17:
            out_bad[(file_name, line_no)] = "field_count"
            continue
        vals = []
        for name, v, tok in zip(CONTACT_FIELDS, fields, raw):
            if tok == "":
                v = None
            vals.append(v)
        bad = False
        for name, v in zip(CONTACT_FIELDS, vals):
            if name in INT_FIELDS and v not in (None, ""):
                if not re.fullmatch(r"[+-]?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                    bad = True
        if bad:
            out_bad[(file_name, line_no)] = "number_format"
        else:
            out_good[(file_name, line_no)] = tuple(
                (int(v) if v not in (None, "") else None) if n in INT_FIELDS else v for n, v in zip(CONTACT_FIELDS, vals))
    return out_good, out_bad


def test_matches_python_csv_on_landed_files(spark, odd_dir):
    lines = read_table(spark, odd_dir, "landing_lines")
    want_good, want_bad = _brute([(r[0], r[1], r[2]) for r in lines.collect()])
    got_good = {(r["file_name"], r["line_no"]): tuple(r[f] for f in CONTACT_FIELDS)
                for r in landing.landing_records(lines).collect()}
    got_bad = {(r["file_name"], r["line_no"]): r["reason"] for r in landing.landing_bad_lines(lines).collect()}
    assert got_bad == want_bad
    assert got_good == want_good


def test_inferred_schema(spark):
    rows = [("a.csv", 1, "n,i,b,d,flag,t,empty"), ("a.csv", 2, "1,5000000000,1.5,x,TRUE,1,"),
            ("a.csv", 3, "-2,3,2,,false,true,"), ("a.csv", 4, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["column_name"]: r["data_type"] for r in landing.infer_landing_schema(lines).collect()}
    assert got == {"n": "int", "i": "bigint", "b": "double", "d": "string", "flag": "boolean",
                   "t": "string", "empty": "string"}
