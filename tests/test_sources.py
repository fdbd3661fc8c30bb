"""Delimited-text ingest on small made-up files."""

import os
import tempfile

from cohortlens.sources.csv import ingest_delimited


def test_tokens_become_null_and_types_are_inferred(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.csv"), "w") as fh:
        fh.write('id,n,x,t,txt,ts\n')
        fh.write('1,1,1.5,NA,"Levante ",2020-01-01T00:00:00Z\n')
        fh.write('2,,n/a,3,"a, ""quoted"" one",2021-06-30T12:30:15.5Z\n')
        fh.write('3,3,NaN,?,,\n')
    typed = ingest_delimited(spark, src, os.path.join(folder, "out"))
    types = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    assert types == {"id": "bigint", "n": "double", "x": "double", "t": "string", "txt": "string", "ts": "timestamp"}
    rows = {r["id"]: r for r in typed.collect()}
    assert rows[1]["txt"] == "Levante " and rows[2]["txt"] == 'a, "quoted" one' and rows[3]["txt"] is None
    assert rows[2]["n"] is None and rows[2]["x"] is None and rows[3]["x"] is None
    assert rows[1]["t"] is None and rows[3]["t"] == "?"
    assert rows[3]["ts"] is None and rows[2]["ts"].isoformat().startswith("2021-06-30")


def test_quoted_fields_may_span_lines(spark):
    # Made-up notes with every kind of line break, quotes, commas and a backslash.
    notes = ["one\ntwo", "a\r\nb, c", 'say ""x""\r', " pad\\ \t", "NA"]
    folder = tempfile.mkdtemp(prefix="csv-")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.csv"), "w", newline="") as fh:
        fh.write('"id","secs","note"\n')
        for i, note in enumerate(notes):
            fh.write(f'"{i}","{i or ""}","{note}"\n')
    types = {"id": "bigint", "secs": "bigint", "note": "string"}
    typed = ingest_delimited(spark, src, os.path.join(folder, "out"), multi_line=True, types=types)
    assert dict(typed.dtypes) == types
    got = [tuple(r) for r in typed.orderBy("id").collect()]
    assert got == [(0, None, "one\ntwo"), (1, 1, "a\r\nb, c"), (2, 2, 'say "x"\r'), (3, 3, " pad\\ \t"), (4, 4, None)]
