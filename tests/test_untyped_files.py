"""CSV files without a schema: nothing shifts, and every value has a say in the type."""

import os

import pytest

from quarry.plans import untyped_files as u
from quarry.sources.tables import Tables

KINDS = {"int": "whole", "bigint": "whole", "double": "decimal", "string": "text"}


def test_kinds_of_all_modelling_tables(spark, sf_small):
    found = {(r.table_name, r.column_name): r for r in u.run_csv_inferred_load(spark, sf_small).collect()}
    for name in u.MODELLING_TABLES:
        table = Tables(spark, sf_small)[name]
        rows, types = table.count(), dict(table.dtypes)
        assert {c for t, c in found if t == name} == set(types)
        for column, kind in types.items():
            row = found[name, column]
            assert row.row_count == rows and row.missing == table.where(f"{column} is null or cast({column} as string) = ''").count()
            if column not in ("ticket", "cabin", "loan_id"):
                assert row.kind == KINDS[kind], (name, column)


# Made-up values that are hard to carry through a delimited file.
HARD = ['a,b', 'he said "no"', "two\nlines", "two\r\nlines", "  edge  ", "日本 é", '"', "\\", "x\\\"y", "'", "#", "\t", ",\n\","]


def test_hard_text_comes_back_unchanged(spark, scratch_dir):
    rows = [(i, text, "1" if i else "9223372036854775808", None if i % 2 else "") for i, text in enumerate(HARD)]
    frame = spark.createDataFrame(rows, "id int, `note, or \"text\"` string, big string, empty string")
    u.write_csv(frame, os.path.join(scratch_dir, "hard"))
    back = u.read_csv_as_text(spark, os.path.join(scratch_dir, "hard"))
    assert back.columns == frame.columns
    assert {int(r[0]): r[1] for r in back.collect()} == dict(enumerate(HARD))
    kinds = {r.column_name: (r.kind, r.missing) for r in u.column_kinds(back).collect()}
    assert kinds == {"id": ("whole", 0), 'note, or "text"': ("text", 0), "big": ("decimal", 0), "empty": ("text", len(HARD))}
    assert dict(u.typed(back, u.column_kinds(back)).dtypes)["id"] == "bigint"


@pytest.mark.parametrize("values,kind", [(["1", "+2", "-3", None], "whole"), (["1", ".5", "2.", "1e3"], "decimal"), (["1", "1d"], "text"),
                                         (["1"] * 50 + ["x"], "text"), (["NaN"], "text"), ([None], "text"), ([], "text")])
def test_one_value_settles_the_kind(spark, values, kind):
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    assert u.column_kinds(frame).first()["kind"] == kind
