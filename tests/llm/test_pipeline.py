"""The corpus pipeline as a whole and stage by stage, on invented texts."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import encoded, known_language, no_benchmark_leaks, no_long_repeats, no_near_duplicates

# Names that operators use for columns of their own.
CLASHING = ["score", "lang_pred", "_language", "fingerprint", "component", "_id", "_key", "kept", "spans", "_marks", "_cut", "decoded", "document", "text_key"]


def _text(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(n))


PASSAGE, ITEM = _text(90, 60), _text(91, 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, a near copy, a repeated passage, a benchmark passage, texts to reject, and a repeated row."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    near = _text(1, 400)
    texts = [
        (1, near), (2, near + " more"), (3, f"{_text(3, 50)} {PASSAGE}"), (4, f"{PASSAGE} {_text(4, 50)}"), (5, f"{_text(5, 30)} {ITEM} {_text(6, 30)}"),
        (6, None), (7, ""), (8, "12 ½ !"), (9, _text(9, 80)), (9, _text(9, 80)), (None, _text(10, 80)),
    ]
    rows = [(i, t, "x", None if t is None else len(t), *[f"{name} {i}" for name in CLASHING]) for i, t in texts]
    schema = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{name} string" for name in CLASHING)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return sorted((r.doc_id or 0) for r in df.select("doc_id").collect())


def _own_columns_kept(df):
    return all(r[name] == f"{name} {r.doc_id}" for r in df.collect() for name in CLASHING)


@pytest.mark.parametrize("stage, ids", [
    (known_language, [0, 1, 2, 3, 4, 5, 9, 9]),
    (no_near_duplicates, [0, 1, 3, 4, 5, 6, 9]),  # 6, 7 and 8: two without words, and one of its own
    (no_long_repeats, [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]),
    (no_benchmark_leaks, [0, 1, 2, 3, 4, 6, 7, 8, 9, 9]),
])
def test_stages(spark, docs, folder, stage, ids):
    found = stage(spark, docs, folder)
    if stage is no_near_duplicates:
        ids = sorted([*ids, 8])
    assert found.columns == docs.columns
    assert _ids(found) == ids and _own_columns_kept(found)
    nothing = docs.limit(0)
    assert stage(spark, nothing, folder).count() == 0


def test_repeats_are_cut_and_counted(spark, docs, folder):
    found = {r.doc_id: r for r in no_long_repeats(spark, docs, folder).collect()}
    assert PASSAGE not in found[4].text and _text(4, 50) in found[4].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.values())


def test_encoding(spark, docs, folder):
    found = encoded(spark, docs, folder)
    assert found.columns == [*docs.columns, "piece_ids", "restored"]
    assert all(r.restored and bool(r.piece_ids) == bool(r.text) for r in found.collect()) and _own_columns_kept(found)
    assert encoded(spark, found, folder).columns == found.columns


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert _ids(found) == [0, 1, 3, 4, 9] and _own_columns_kept(found)
    assert all(r.restored for r in found.collect())
