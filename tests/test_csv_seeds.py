"""CSV seed files read with inference, overrides, BOMs and empty seeds (files made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest

from tidemark.sources.seeds import SeedError, read_seed

BOM = "﻿"


def _file(text: str, name: str = "seed.csv") -> str:
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_inference_keeps_microseconds_and_strips_bom(spark):
    path = _file(BOM + "seed_id,first_name,birthday,score\n"
                 "1,Ann,2016-08-20 16:44:49.123456,1.5\n2,\"Bo, Jr\",2016-08-21 01:02:03,2\n")
    df = read_seed(spark, path)
    assert df.columns == ["seed_id", "first_name", "birthday", "score"]
    types = dict(df.dtypes)
    assert types["seed_id"] == "int" and types["birthday"] == "timestamp_ntz" and types["score"] == "double"
    rows = {r.seed_id: r for r in df.collect()}
    assert rows[1].birthday == dt.datetime(2016, 8, 20, 16, 44, 49, 123456)
    assert rows[2].first_name == "Bo, Jr"


def test_overrides_keep_exact_text(spark):
    path = _file("seed_id,seed_id_str,a_bool,looks_like_a_bool,looks_like_a_date\n"
                 "1,007,true,true,2020-01-01\n2,010,false,0,2020-01-02\n")
    df = read_seed(spark, path, {"seed_id_str": "string", "looks_like_a_bool": "string",
                                 "looks_like_a_date": "string"})
    types = dict(df.dtypes)
    assert types["a_bool"] == "boolean" and types["seed_id_str"] == "string"
    assert sorted(r.seed_id_str for r in df.collect()) == ["007", "010"]
    assert {r.looks_like_a_bool for r in df.collect()} == {"true", "0"}


def test_empty_seed_has_columns_and_no_rows(spark):
    df = read_seed(spark, _file("id,name\n"))
    assert df.columns == ["id", "name"] and df.count() == 0


def test_wrong_delimiter_is_refused(spark):
    path = _file("id;name\n1;a\n")
    with pytest.raises(SeedError):
        read_seed(spark, path, sep=",", expected_columns=["id", "name"])
    assert read_seed(spark, path, sep=";", expected_columns=["id", "name"]).count() == 1


def test_unknown_override_is_refused(spark):
    with pytest.raises(SeedError):
        read_seed(spark, _file("id\n1\n"), {"nope": "string"})
