"""Operations on documents against plain-Python restatements, on small rows with odd cases."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from flipline.llm import bpe, decontaminate, language, near_duplicates, packed_ids, quality, toxicity
from flipline.llm.components import connected_components
from flipline.llm.queries import tokenizer

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
PASSAGE = " ".join(f"word{i} the of" for i in range(8))
TEXTS = {
    1: "The quick brown fox. " * 30, 2: "The quick brown fox. " * 30, 3: None, 4: "", 5: " \n\t ", 6: "one two three",
    7: PASSAGE, 8: "before it " + PASSAGE.upper() + " and after", 9: "naïve Ünïcode 中文 text　with spaces 😀 don't I'LL 12345",
    10: " ".join(f"w{i}" for i in range(60)), 11: " ".join(f"w{i}" for i in range(59)) + " other", 12: "x" * 3000, 13: "a <|endoftext|> b",
    14: " ".join(f"long{i % 977}" for i in range(20_000)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 0.5) for i, t in TEXTS.items()] + [(None, "a row without an id here", "extra", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, items string, score double")


def as_u32(ids):
    return np.array(ids, "<u4").tobytes()


def test_byte_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    definition = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    rows = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).where("doc_id is not null").collect()
    assert sorted(rows) == sorted(bpe.encode_and_decode(docs, definition).where("doc_id is not null").collect())
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == as_u32(ids) and r.n_tokens == len(ids)
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_long_runs_of_blanks_are_encoded(spark):
    from tokenizers import Tokenizer
    definition, text = tokenizer("byte_bpe_50k.json"), "a" + " " * 2_000_000 + "b c"
    row = bpe.encode_and_decode(spark.createDataFrame([(1, text)], "doc_id long, text string"), definition).first()
    assert row.text == text and bytes(row.ids) == as_u32(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)
    assert bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


def test_joins_that_split_a_word_are_repaired():
    coder = bpe.ByteBpe(tokenizer("byte_bpe_50k.json"))
    text = "international understanding 中文"
    raw = text.encode()
    for cut in range(1, len(raw)):
        if raw[cut] & 0xC0 != 0x80:  # chunks are whole characters
            left, right = coder.ids(raw[:cut].decode()), coder.ids(raw[cut:].decode())
            coder.merge(left, right)
            assert left == coder.ids(text)


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17])
def test_packed_ids_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 3 * packed_ids.BLOCK + 77).astype(np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start, count in ((0, len(ids)), (packed_ids.BLOCK - 1, 2), (len(ids) - 5, 5), (5000, 0)):
        assert (packed_ids.unpack(packed, bits, start, count) == ids[start:start + count]).all()


def test_packed_ids_of_documents_in_order(docs, spark, tmp_path):
    from tokenizers import Tokenizer
    definition = tokenizer("word_bpe_49k.json")
    library, at = Tokenizer.from_str(definition), 0
    packed_ids.write_packed_ids(docs.where("doc_id is not null"), str(tmp_path / "ids"), definition, end_id=2)
    rows = packed_ids.read_packed_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(TEXTS)
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(as_u32(ids)))
        at += len(ids)


def test_benchmark_overlap(docs, spark):
    items = {1: PASSAGE, 2: "quick BROWN fox", 3: None, 4: "...", 5: "nowhere to be found", 6: "fox the quick"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, t in items.items():
        words = word.findall((t or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(i))
    rows = decontaminate.benchmark_overlap(docs, benchmark).where("doc_id is not null").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        words, hit, found = word.findall((TEXTS[r.doc_id] or "").translate(LOWER)), set(), set()
        for w, owners in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k:k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    found |= owners
        assert (r.n_words, r.n_hit, r.n_items, r["items"]) == (len(words), len(hit), len(found), sorted(found)), r.doc_id
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert decontaminate.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("at_once", [3, 10_000])
def test_near_duplicate_groups(spark, monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "SETS_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    base = [f"t{i}" for i in range(120)]
    texts = dict(TEXTS)
    for i in range(100, 160):  # copies with a few words changed, some of them too many
        words = list(base)
        for at in rng.integers(0, 120, int(rng.integers(0, 5))):
            words[at] = f"z{rng.integers(1000)}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()) + [(None, "no id")], "doc_id long, text string")
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along the links
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = near_duplicates.near_duplicate_groups(frame).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.without_near_duplicates(frame).where("doc_id is not null")
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_duplicates.near_duplicate_groups(frame.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text, other = " ".join(f"w{k}" for k in range(60)), " ".join(f"v{k}" for k in range(60))
    rows = [(1, text, "x"), (1, text, "x"), (2, text + " end", "x"), (2, other, "x"), (None, text, "x"), (None, "alone here", "x"), (None, "alone here", "x"),
            (3, None, "x"), (3, None, "x"), (4, None, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[3], rows[5], rows[7], rows[9]]))


@pytest.mark.parametrize("kind", ["int", "string"])
def test_near_duplicates_with_other_types_of_id(spark, kind):
    rows = [(i, " ".join(f"w{k}" for k in range(60)) + " end" * i) for i in range(1, 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(f"cast(doc_id as {kind}) as doc_id", "text")
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(frame).collect()] == [1, 1, 1]


@pytest.mark.parametrize("at_once", [8, 1 << 20])
def test_components_of_a_long_path(spark, monkeypatch, at_once):
    monkeypatch.setattr("flipline.llm.components.EDGES_AT_ONCE", at_once)
    edges = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 90L"))
    assert {r.node: r.root for r in connected_components(edges).collect()} == {i: 0 for i in range(41)} | {90: 90, 100: 90}


ENGLISH = "the house stands near the river and the people walk along the water every morning with their dogs"
GERMAN = "das haus steht nahe dem fluss und die leute gehen jeden morgen mit ihren hunden am wasser entlang"


def test_language_of_whole_and_mixed_texts(docs, spark):
    def shuffled(words, seed):
        return " ".join(np.random.default_rng(seed).permutation(words.split()))
    model = language.fit([(shuffled(w, i), lang) for i in range(20) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))], chains=200)
    rows = spark.createDataFrame([(1, "people near the water", "x"), (2, "die leute am fluss", "x"), (3, None, "x"), (4, "123 !?", "x")], "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in language.predict_language(rows, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == 0
    assert {r.lang_pred for r in language.predict_language(docs.drop("items"), None).collect()} == {"und"}


def test_language_reads_every_letter():
    import pyarrow as pa
    model = language.fit([(" ".join(np.random.default_rng(i).permutation(w.split())), lang) for i in range(20) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))], chains=200)
    joined = "".join(["dieleute", *ENGLISH.split(), "amwasser"])
    shares, counts = model.of_texts(pa.array(["people\u00a0near\u3000the water", joined, "", "12\u00a034"]))
    assert counts.tolist() == [4, -(-len(joined) // 16), 0, 0]
    assert [model.languages[k] for k in shares[:2].argmax(axis=1)] == ["en", "en"]


def test_forward_backward_against_all_label_sequences():
    import itertools
    rng = np.random.default_rng(5)
    emitted, moves = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    exact, total = np.zeros((4, 3)), 0.0
    for labels in itertools.product(range(3), repeat=4):
        p = np.exp(sum(emitted[t, 0, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total += p
        exact[range(4), labels] += p
    found, expected = language.forward_backward(emitted, np.ones((4, 1), bool), moves)
    assert np.allclose(found[:, 0], exact / total) and np.isclose(expected.sum(), 3)


def test_quality_keeps_the_target_and_drops_junk(spark):
    rng = np.random.default_rng(1)
    words = [f"word{chr(97 + i)}" for i in range(26)]
    good = [(i, " ".join(rng.choice(words, 80))) for i in range(200)]
    junk = [(1000 + i, " ".join(w + "###" for w in rng.choice(words, 80))) for i in range(40)]
    frame = spark.createDataFrame(good + junk + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(1000 + i, 0) for i in range(5)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_quality(frame, labels).collect()}
    assert len(kept & set(range(200))) >= 195 and not kept & set(range(1000, 1040))
    assert quality.select_quality(frame, labels.limit(0)).where("kept").count() == frame.count()
    drawn = quality.resample(quality.select_quality(frame, labels).select("doc_id", "text_hash", "weight"), 17)
    assert drawn.where("kept").count() == 17


def test_toxicity_sees_through_disguises(spark):
    # Made-up sentences; one in three holds an insult.
    rng = np.random.default_rng(2)
    plain = "we saw many people walk along river today while others stayed home and read books".split()
    rows = [(i, " ".join([*rng.permutation(plain)[:8], *(["idiot"] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(known, known.select("text", "toxic"))
    asked = {1: "you 1d10t", 2: "what an i d i o t", 3: "such an IDIOOOOT!!", 4: "people walk along the river", 5: None, 6: "i.d.i.o.t",
             7: "such a i d i o t", 8: "what an i d 1 o t", 9: "u r a 1 D i 0 t !", 10: "steps 1 3 4 5 0 a b c along the river"}
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), model).collect()}
    assert scored == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 1, 7: 1, 8: 1, 9: 1, 10: 0}


def test_held_out_accuracy(spark):
    from conftest import data_dir
    from flipline.llm import queries
    folder = data_dir("sf0.01")
    known = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    languages = queries.document_language(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in languages]) > 0.97
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    toxic = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.toxic == r.predicted for r in toxic]) > 0.9


def test_signs_that_are_no_letters():
    assert [language.spelled(w) for w in ("½", "²³", "Ⅷ", "x²", "don't", "été")] == [[], [], [], ["x"], ["dont"], ["été"]]
