"""Exports round-trip exactly; the suite runs its stages in order."""

from collections import Counter

import pytest

from adyield.plans import exports
from adyield.sources.csv import read_csv_positional
from adyield.sources.tables import read_table


def _counter(rows):
    return Counter(tuple(r) for r in rows)


def test_export_split_round_trip(spark, sf001, tmp_path):
    train, test = str(tmp_path / "train"), str(tmp_path / "test")
    out = exports.export_split(spark, sf001, train, test)
    cols = list(exports.EXPORT_COLUMNS)
    assert out.columns == cols + ["part"]
    src = read_table(spark, sf001, "spend_extract").select(*cols).collect()
    assert _counter(out.select(*cols).collect()) == _counter(src)
    for part, path in (("train", train), ("test", test)):
        back = read_csv_positional(spark, path, cols).collect()
        assert _counter(back) == _counter(out.filter(out.part == part).select(*cols).collect())
    n = len(src)
    share = out.filter(out.part == "test").count() / n
    assert n >= 100 and 0.25 <= share <= 0.35


def test_export_refuses_to_overwrite(spark, sf0001, tmp_path):
    train, test = str(tmp_path / "train"), str(tmp_path / "test")
    exports.export_split(spark, sf0001, train, test)
    with pytest.raises(Exception):
        exports.export_split(spark, sf0001, train, test)


def test_export_indexed_round_trip(spark, sf001, tmp_path):
    train, test = str(tmp_path / "train"), str(tmp_path / "test")
    out = exports.export_indexed(spark, sf001, train, test)
    cols = list(exports.EXPORT_COLUMNS) + ["indexed_city", "indexed_onet"]
    assert out.columns == cols + ["part"]
    assert out.count() == read_table(spark, sf001, "spend_extract").count()
    back = read_csv_positional(spark, train, cols).collect()
    want = out.filter(out.part == "train").select(*cols).collect()
    assert _counter(tuple(None if v is None else str(v) for v in r) for r in want) == _counter(back)


def test_model_suite_runs_stages_in_order(spark, sf001):
    rows = exports.model_suite(spark, sf001).orderBy("seq").collect()
    assert [(r.stage, r.seq) for r in rows] == [("export_split", 1), ("glm_holdout", 2), ("forest_holdout", 3)]
    assert rows[0].r2 is None and rows[0].passed


@pytest.mark.parametrize("name", ["export_split", "export_indexed"])
def test_export_rows_match_reference_sql(spark, sf001, tmp_path, name):
    from adyield.plans import modelling_sql
    from compare import duck, rows_match

    got = getattr(exports, name)(spark, sf001, str(tmp_path / "train"), str(tmp_path / "test")).collect()
    want = duck(sf001).sql(getattr(modelling_sql, f"{name.upper()}_SQL")).fetchall()
    assert rows_match(got, want) is None
