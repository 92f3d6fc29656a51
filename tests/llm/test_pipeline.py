"""The stages of the corpus pipeline, each alone and all together, on small tables that the tests build."""

import hashlib
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, n string, root string, set_id string, word string"
WORDS = {"en": "the river runs under an old stone bridge where people wait for their morning boat and talk about weather".split(),
         "de": "der fluss fließt unter einer alten brücke hindurch während die leute auf das boot warten und über wetter reden".split()}


def text(seed: int, lang: str = "en", n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def row(doc_id, said, lang="en"):
    """A document with further columns whose names the stages use themselves."""
    return doc_id, said, lang, "web", len(said or ""), 1, "n", "r", "s", "w"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [row(i, text(i, lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    docs += [row(100, text(0) + " boat"), row(101, text(2)), row(102, None), row(103, ""), row(104, "12 34 !?"), docs[4], docs[4],
             row(None, text(500)), row(105, text(900, n=40) + " " + text(901, n=10))]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60)] + [(None, 1, None), (61, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", text(900, n=40)), ("b2", None), ("b3", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(rows) -> list:
    return sorted((r.doc_id for r in rows.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_language_drops_only_texts_without_letters(spark, docs, tables):
    kept = pipeline.in_a_language(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if i not in (102, 103, 104)]


def test_quality_returns_rows_of_its_input(spark, docs, tables):
    kept = pipeline.of_good_quality(spark, docs, tables)
    assert kept.columns == docs.columns and kept.count() > 0
    assert kept.exceptAll(docs).isEmpty()


def test_one_row_of_each_group_of_copies_stays(spark, docs, tables):
    kept = pipeline.once_each(spark, docs, tables)
    assert kept.columns == docs.columns
    # 100 and 101 are copies of 0 and 2; document 4 comes three times.
    assert ids(kept) == [*range(80), 102, 103, 104, 105, None]


def test_only_the_document_with_a_benchmark_item_goes(spark, docs, tables):
    kept = pipeline.without_benchmark(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if i != 105]


def test_token_ids_decode_to_the_text(spark, docs, tables):
    encoded = pipeline.as_token_ids(spark, docs, tables).collect()
    said = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(encoded) == docs.count()
    for r in encoded:
        assert r.decoded_sha256 == hashlib.sha256(said[r.doc_id].encode()).hexdigest() and len(r.ids) == 4 * r.n_tokens


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_stage_on_an_empty_table(spark, docs, tables, name, stage):
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_whole_pipeline(spark, docs, tables):
    result = ids(pipeline.run(spark, tables))
    assert result and len(result) == len(set(result)) and not {100, 101, 102, 103, 104, 105} & set(result)
