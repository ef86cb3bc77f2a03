"""Each text operator against a plain version of its rule, on small rows made up for the tests."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hourwise.llm import chats, encoding, fingerprints, mixing, neighbours, packing, repeats, similar, token_files, toxicity
from hourwise.llm.storage import new_folder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, key string"


def words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


# Made-up documents: copies, near copies, shared passages, null and empty texts, repeated rows and ids.
TEXTS = [
    (1, words(0, 60)),
    (2, words(0, 60)),
    (3, words(0, 57) + " x y z"),
    (4, words(1000, 80) + " " + words(0, 40) + "\n" + words(1100, 9)),
    (5, words(2000, 50) + " " + words(2000, 50)),
    (6, None),
    (7, ""),
    (8, "  \t\n "),
    (9, "One two"),
    (10, "one TWO"),
    (10, "one TWO"),
    (None, "no id here"),
    (11, "É" * 3000 + " end  of\n\n text"),
    (12, words(5000, 3000)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None, "ab"[n % 2] if n % 3 else None, None, "clash", "clash", None) for n, (i, text) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_are_those_of_whole_texts():
    texts = [text for _, text in TEXTS] + ["  a  b\n\nc \t d", "a\x1cb \x1c c", "x y 　 z", "l'été 's\n", " x ", "é ́a"]
    texts += ["<|endoftext|> a", "a b<|endoftext|>  C <|startoftext|>x", "ΟΔΟΣ İI ΣΑΣ", "e\u0301 E\u0301 ﬁ 한국 12345 日本語", "=" * 300 + "ab" * 500]
    texts += [f"a{chr(code)}b {chr(code)}{chr(code)}1" for code in [*range(0x2500), *range(0xA640, 0xAC00, 7), *range(0x10000, 0x1FFFF, 97)]]
    for path in (BYTES, WORDS):
        for ordinary in (False, True):
            plain = Tokenizer.from_file(path)
            plain.encode_special_tokens = ordinary
            for text, ids in zip(texts, encoding.Encoder(path, ordinary).encode(pa.array(texts)), strict=True):
                assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_near_duplicates_match_all_pairs(documents, nothing):
    sets = []
    for doc_id, text in TEXTS:
        said = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(said[i : i + 5]) for i in range(max(1, len(said) - 4))} if said else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, (doc_id, _) in zip(group, sets):
        ids[g].append(doc_id)
    expected = Counter((d, len(s), min((i for i in ids[g] if i is not None), default=None)) for g, (d, s) in zip(group, sets))
    found = similar.group_similar(documents).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected

    kept = similar.drop_similar(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 11, 12]
    assert similar.group_similar(nothing).count() == 0


def test_repeated_windows_are_removed(documents, nothing):
    split = [(text or "").encode().split() for _, text in TEXTS]
    times = Counter(tuple(said[i : i + 35]) for said in split for i in range(len(said) - 34))
    expected = Counter()
    for (doc_id, _), said in zip(TEXTS, split):
        gone = {i + j for i in range(len(said) - 34) if times[tuple(said[i : i + 35])] > 1 for j in range(35)}
        expected[doc_id, len(said), len(gone), b" ".join(w for i, w in enumerate(said) if i not in gone).decode()] += 1
    found = repeats.remove_repeats(documents)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()) == expected
    assert found.columns == [*documents.columns, "n_words", "n_removed", "kept"]
    assert repeats.remove_repeats(nothing).count() == 0


def test_packing_places_every_id_once(documents, nothing):
    found = packing.pack_documents(documents, BYTES, 0, max_tokens=64, keep_ids=True).collect()
    plain = Tokenizer.from_file(BYTES)
    assert sum(r.length for r in found) == sum(len(plain.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in TEXTS)
    sequences = defaultdict(list)
    for row in found:
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(nothing, BYTES, 0).count() == 0


def test_shortest_pack_first_holds_all_pieces():
    counts = {700: 3, 400: 5, 300: 7, 24: 100, 1: 9}
    held = Counter()
    for many, pack in packing.shortest_pack_first(counts, 1024):
        assert sum(length * each for length, each in pack) <= 1024
        for length, each in pack:
            held[length] += many * each
    assert held == counts


def test_token_files_read_back(spark, documents, nothing):
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(documents, folder, WORDS, 1)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_file(WORDS), 0
    for row, (doc_id, text) in zip(found, sorted(TEXTS, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "")), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    empty = new_folder(spark, "token-files")
    token_files.write_token_files(nothing, empty, WORDS, 1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_mix_comes_near_its_targets(spark, documents, nothing):
    sizes = spark.createDataFrame([("a", 100, 1), ("b", 1000, 1), (None, 900, 1)], "source string, source_size long, source_rows long")
    # 3000 words by weights 3, 1, 2: a stops at 200, null then at 1800, and b gets the rest.
    assert {r.source: round(r.target) for r in mixing.source_targets(sizes).collect()} == {"a": 200, "b": 1000, None: 1800}
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('w ', cast(1 + id % 50 as int)) text", "if(id % 3 = 0, 'x', 'y') source")
    mix = mixing.mix_sources(rows)
    by_source = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) < 0.02 * r.target for r in by_source.collect())
    assert mix.where("taken > 2 * size").isEmpty()
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(rows).collect())
    assert mixing.mix_sources(documents).count() == len(TEXTS)
    assert mixing.mixed_copies(documents).columns == documents.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_chat_events_fold_and_read_back(spark):
    # Made-up turns, with the written form's own control strings in them.
    rows = [
        (1, 1, 1, "start", "user", "a ### b"),
        (1, 1, 2, "delta", None, r" \### </turn>"),
        (1, 2, 3, "start", "assistant", "wrong"),
        (1, 2, 4, "regenerate", None, None),
        (1, 2, 5, "delta", None, "right "),
        (1, 2, 6, "delta", None, "\\\\</turn>\\"),
        (1, 3, 7, "start", "assistant", "old"),
        (1, 3, 8, "edit", None, "new"),
        (2, 1, 1, "start", None, None),
    ]
    events = spark.createDataFrame(rows, "conv_id long, message long, seq long, kind string, role string, text string")
    found = {r.conv_id: r for r in chats.read_formatted(chats.format_conversations(events)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", r"a ### b \### </turn>"), ("assistant", "right \\\\</turn>\\"), ("assistant", "new")]
    assert found[1].learned_text == "right \\\\</turn>\\new"
    assert [tuple(t) for t in found[2].turns] == [("", "")]
    assert chats.format_conversations(events.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark, nothing):
    # Made-up texts: every fourth one has words that begin with a stem found only in toxic texts.
    rows = [(i, f"{words(i, 30)} {f'grolk{i % 7} and grolk{i % 5}' if i % 4 == 0 else 'fine'}", int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(labelled, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 100 and np.mean([r.predicted == r.toxic for r in scored]) > 0.97
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r.score < 0.7 for r in odd)
    untrained = toxicity.train(nothing, labelled.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(nothing, untrained).count() == 0
    assert toxicity.score_toxicity(spark.createDataFrame([("such an idiot",)], "text string"), untrained).first().predicted == 1


def test_neighbours_find_most_true_ones(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((1500, 24)) * random.uniform(0.5, 2, (1500, 1))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 10).orderBy("rank").collect():
        found[row.query_id].append(row.vec_id)
        assert row.score == pytest.approx(float(vectors[row.query_id] @ vectors[row.vec_id]))
    right = total = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        right += len(set(best) & set(found[query]))
        total += 10
        assert len(found[query]) == 10
    assert set(found) == set(range(0, 1500, 20)) and right / total >= 0.9
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_multi_index_finds_all_within_the_radius():
    random = np.random.default_rng(3)
    codes = random.integers(0, 256, (3000, 32), np.uint8)
    codes[:200] = codes[0]
    codes[:200, 3] = random.integers(0, 256, 200)
    index = neighbours.MultiIndex(codes, 20)
    assert index._probes is not None
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    assert index.within(codes[0], 1).tolist() == np.flatnonzero(distances <= 20).tolist()


def test_near_copies_without_ids_are_grouped(spark):
    # Made-up near copies: two without ids, and one without beside one with.
    texts = [(None, words(0, 60)), (None, words(0, 57) + " x y z"), (1, words(500, 60)), (None, words(500, 57) + " x y z"), (None, words(900, 60))]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    groups = Counter(r.group for r in similar.group_similar(rows).collect())
    assert sorted(groups.values()) == [1, 2, 2]
    assert similar.drop_similar(rows).count() == 3


def test_packed_corpus_holds_its_texts(spark, documents):
    pieces = defaultdict(list)
    for row in corpus_pipeline.pack(spark, documents.where("doc_id in (1, 4, 12)"), "").collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4")))
    plain = Tokenizer.from_file(BYTES)
    for doc_id, found in pieces.items():
        ids = np.concatenate([ids for _, ids in sorted(found, key=lambda piece: piece[0])])
        assert plain.decode(ids[:-1].tolist()) == dict(TEXTS)[doc_id]
    assert len(pieces) == 3


def test_fingerprints_follow_content(spark):
    base = words(0, 300)
    rows = [(base, base), (base, words(0, 200) + " " + words(900, 100)), (base, words(5000, 300)), (None, ""), ("short text", "short text, edited")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    same, edited, other, empty, short = [r.near for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert same == empty == 1 and 0.3 < edited < 0.7 and other == 0 and short > 0


def test_fingerprints_show_short_passages_of_long_texts(spark):
    # Two made-up texts of 20,000 words that share 200.
    one = words(0, 20_000)
    other = words(100_000, 5_000) + " " + words(7_000, 200) + " " + words(200_000, 14_800)
    row = spark.createDataFrame([(one, other)], "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    row = row.select("*", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).first()
    places = {anchor.hash: anchor.position for anchor in row.a.words}
    shifts = [places[anchor.hash] - anchor.position for anchor in row.b.words if anchor.hash in places]
    assert row.near > 0 and len(shifts) > 50 and set(shifts) == {2_000}


def test_fingerprints_compare_texts_of_all_lengths(spark):
    # Made-up pairs on both sides of 200 characters: with words, and without any space.
    unspaced = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(210))
    rows = [(words(100, 45), words(100, 34)), (unspaced, unspaced[:190]), (unspaced, words(100, 45))]
    assert all(len(a) > 200 for a, _ in rows) and all(len(b) < 200 for _, b in rows[:2])
    pairs = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    spaced, without, different = [r.near for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert spaced > 0.5 and without > 0.8 and different == 0
