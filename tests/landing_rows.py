"""Build small landing tables from dicts, filling absent fields with null."""

import datetime as dt

from shoplake.specs import LANDING

LANDED = dt.datetime(2024, 2, 1, 2, 0)


def landing_df(spark, name, rows):
    schema = LANDING[name]
    full = []
    for i, row in enumerate(rows):
        row = dict(row)
        row.setdefault("source_file", "landing/a.json")
        row.setdefault("record_no", i)
        row.setdefault("landed_at", LANDED)
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
