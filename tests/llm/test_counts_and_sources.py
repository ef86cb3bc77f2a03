"""Token counts, resampling and the source audit against plain versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourwise.llm import resampling, source_audit, token_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, RANK string, term string"


def lower(text):
    return re.sub("[A-Z]", lambda found: found.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented words in two languages and five sources; null and empty texts, repeated rows and ids."""
    chance = random.Random(5)
    vocabulary = ["the", "of", "Zoë", "l'eau", "x1y", "Straße", "日本", "ab", "ABBA", "river", "stone", "light"]
    found = []
    for i in range(240):
        lang, source = ("en", "fr")[i % 2], f"s{chance.choice([0, 0, 0, 1, 2, 3])}"
        some = vocabulary[: 6 + 2 * int(source[1])]
        text = chance.choice([" ", "\n", ", "]).join(chance.choice(some) for _ in range(chance.randrange(60)))
        found.append((i, text, lang, source, "clash", "clash", "clash"))
    extra = [(300, None, "en", "s9"), (301, "", None, None), (302, "lonely words", None, "s0"), (None, "no id " * 30, "en", None), (5, "again", "fr", "s1")]
    return found + [(*row, None, None, None) for row in extra + extra[:1]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_merging_on_arrays_counts_the_tokenizer_s_tokens():
    tokenizer, counter = Tokenizer.from_file(BYTES), token_counts.TokenCounter(BYTES)
    chance = random.Random(3)
    pieces = ["a", "aa", "b", " ", "  ", "\n", "\t", "'s", "'ll", "12", "é", "=", "==", "<|endoftext|>", "　", "\x1c", "日", "the", "ing"]
    texts = ["".join(chance.choices(pieces, k=chance.randrange(40))) for _ in range(3000)]
    texts += ["", "a" * 5000, "ab" * 3000, " " * 999, "<|endoftext|>" * 3, "".join(chance.choices("abcdefgh", k=9000))]
    wanted = [len(found.ids) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts).tolist() == wanted


def test_token_counts_keep_rows_and_other_columns(documents, rows):
    tokenizer = Tokenizer.from_file(BYTES)
    found = token_counts.count_tokens(documents, BYTES, limit=50)
    assert found.columns == ["doc_id", "text", "lang", "source", "RANK", "term", "n_bytes", "n_tokens", "over_limit"]
    wanted = Counter()
    for row in rows:
        tokens = len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        wanted[row[0], row[1], len((row[1] or "").encode()), tokens, tokens > 50] += 1
    assert Counter(map(tuple, found.select("doc_id", "text", "n_bytes", "n_tokens", "over_limit").collect())) == wanted


def features(text, most=3):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(found), [" ".join(found[i : i + size]) for size in range(1, most + 1) for i in range(len(found) - size + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_crcs_from_prefixes_are_those_of_the_runs(monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    chance = random.Random(1)
    texts = [None, "", "a", "A b", "É_x y1 ÀB", "x" * 5000 + " y z " + "q" * 70 + " 12"]
    texts += ["".join(chance.choices("ab 9ÉZ-\n", k=chance.randrange(300))) for _ in range(100)]
    for text in texts:
        found = np.concatenate(list(resampling.run_crcs(text)))
        assert sorted(found.tolist()) == sorted(zlib.crc32(feature.encode()) for feature in features(text)[1])


def test_resampling_follows_its_rule(spark, documents, rows):
    target = ["the river of light", "Stone river stone", None, "ab"]
    found = resampling.resample(documents, spark.createDataFrame([(text,) for text in target], "text string"), percent=10)
    source = Counter(bucket(feature) for row in rows for feature in features(row[1])[1])
    wished = Counter(bucket(feature) for text in target for feature in features(text)[1])
    all_source, all_wished = sum(source.values()), sum(wished.values())

    def gain(b):
        return math.floor(1000 * math.log((wished[b] + 1) * (all_source + 10_000) / ((source[b] + 1) * (all_wished + 10_000))))

    scored = []
    for doc_id, text, *_ in rows:
        n_words, some = features(text)
        weight = sum(gain(bucket(feature)) for feature in some)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((n_words >= 20, score, doc_id, len(some), weight))
    drawn = sorted((row for row in scored if row[0]), key=lambda row: (-row[1], -1 if row[2] is None else row[2]))
    drawn = drawn[: 10 * len(drawn) // 100]
    assert len(drawn) > 5
    ranks = {(row[2], row[3]): i for i, row in enumerate(drawn, start=1)}
    wanted = Counter((doc_id, n, weight, score, ranks.get((doc_id, n))) for _, score, doc_id, n, weight in scored)
    assert Counter(map(tuple, found.collect())) == wanted


def plain_audit(rows, least=10, top=10):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        text, lang, source = (value or "" for value in row[1:4])
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        groups.add((lang, source))
        docs[lang].update(found.keys())
        counts[lang, source] += found
        counts[lang, None] += found
    wanted = set()
    for lang, source in groups:
        kept = [term for term, n in docs[lang].items() if n >= least]

        def shares(group):
            size = sum(counts[lang, group][term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (counts[lang, group][term] + 2) // size for term in kept}

        p, whole = shares(source), shares(None)
        price = lambda a, b: (a - b) ** 2 // (a + b)
        parts = {"pair": [], "term": []}
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                q = shares(other)
                parts["pair"].append((sum(price(p[term], q[term]) for term in kept), other))
        parts["term"] = [(price(p[t], whole[t]), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
        for part, items in parts.items():
            items.sort(key=lambda item: (-item[0], item[1].encode()))
            for rank, (value, item) in enumerate(items[: top if part == "term" else None], start=1):
                wanted.add((lang, source, part, item, value, rank))
    return wanted


@pytest.mark.parametrize("terms,sources", [(8_192, 64), (3, 2)])
def test_source_audit_agrees_with_all_terms_priced(monkeypatch, documents, rows, terms, sources):
    monkeypatch.setattr(source_audit, "SLICE_TERMS", terms)
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    found = source_audit.audit_sources(documents).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_audit(rows)


def test_shares_are_exact_for_large_counts():
    counts, size = np.array([0, 2, 7 * 10**12, 10**15]), 10**15 + 3
    assert source_audit.share(counts, size).tolist() == [1 + 10**9 * int(count) // size for count in counts]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(nothing, BYTES, 10).count() == 0
    assert resampling.resample(nothing, nothing).count() == 0
    assert source_audit.audit_sources(nothing).count() == 0
