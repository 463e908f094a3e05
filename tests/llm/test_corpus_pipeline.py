"""Stages of the corpus pipeline, on documents made up for the tests."""

import random

import pytest

from corpus_pipeline import STAGES, as_pieces, in_a_language, not_toxic, run, without_benchmarks, without_copies

SCHEMA = "doc_id bigint, text string, lang string"
WORDS = {"en": "the cat sat with those other things on that old mat while they were thinking about the weather".split(),
         "de": "der Hund läuft über die große Straße und sieht nicht dass ein Auto schnell kommt weil es regnet".split()}


def _documents(draws, labelled):
    return [(i, " ".join(draws.choices(WORDS[lang], k=30)), lang if labelled else None)
            for i, lang in enumerate(["en", "de"] * 100)]


def test_noise_is_in_no_language(spark):
    draws = random.Random(5)
    # Random letters and Russian words, made up for this test.
    noise = [(1000 + i, " ".join("".join(draws.choices("bcdfghjkqvwxyz", k=6)) for _ in range(30)), None) for i in range(20)]
    foreign = [(2000, "это было давно когда мы жили в старом доме на берегу реки", None), (2001, "12 ?!", None), (2002, None, "en")]
    docs = spark.createDataFrame(_documents(draws, True) + noise + foreign, SCHEMA)
    assert sorted(r.doc_id for r in in_a_language(spark, docs, "").collect()) == list(range(200))


def test_texts_stay_if_no_language_is_named(spark):
    docs = spark.createDataFrame(_documents(random.Random(5), False) + [(2001, "12 ?!", None), (2002, None, None)], SCHEMA)
    assert sorted(r.doc_id for r in in_a_language(spark, docs, "").collect()) == list(range(200))


PASSAGE = "which of these four planets has the longest day measured in hours on earth today"
CLASHING = "doc_id bigint, text string, lang string, score string, predicted int, kept string, component_id int, contaminated string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with planted copies, benchmark passages and a made-up toxic word; their columns clash with those of the stages."""
    draws = random.Random(9)
    texts = {i: (" ".join(draws.choices(WORDS[lang], k=60)), lang) for i, lang in enumerate(["en", "de"] * 150)}
    toxic = range(0, 300, 6)
    for i in toxic:
        texts[i] = (texts[i][0] + " grumblox " + texts[i][0], "en")
    texts |= {1000: texts[1], 1001: (texts[1][0] + " again", "de"), 1002: (f"{texts[3][0]} {PASSAGE} {texts[5][0]}", "en")}
    rows = [(i, text, lang, f"own {i}", i, "own", None, "own") for i, (text, lang) in texts.items()]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows + [(2000, None, None, *[None] * 5)], CLASHING).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("stage,gone", [(not_toxic, set(range(0, 300, 6))), (without_copies, {1000, 1001}), (without_benchmarks, {1002})])
def test_stage_drops_only_what_it_finds(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((tuple(r) for r in docs.collect() if r.doc_id not in gone), key=str)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_pieces_decode_to_the_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id: r.text for r in as_pieces(spark, docs, folder).collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_pieces_take_one_python_process_a_task(spark, folder):
    pieces = as_pieces(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert pieces._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_all_stages_keep_the_clean_documents(spark, folder):
    out = run(spark, folder)
    assert [name for name, _ in STAGES] == ["language", "toxicity", "near duplicates", "benchmark passages", "pieces"]
    assert {r.doc_id for r in out.collect()} == set(range(300)) - set(range(0, 300, 6))
