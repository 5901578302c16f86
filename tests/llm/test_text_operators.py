"""Every text operator on small rows (all made up), against plain Python where a rule is exact.

The rows hold nulls, empty texts, repeated rows, a long text and an extra
column whose name an operator also uses.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import (
    benchmark_overlap, chat_format, components, licence_notices, line_cleaning, near_duplicates, partial_matching,
    repeated_passages, secret_scan, source_mixing, token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, n_words string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioubcdlmnrstäé", k=rng.randint(2, 7))) for _ in range(n)]
    return " ".join(w + (".\n" if i % 11 == 10 else "") for i, w in enumerate(words)) + "."


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = prose(1, 120)
    near = base.replace(base.split()[5], "changed", 1)
    shared = prose(2, 90)
    texts = [base, base, near, prose(3, 150) + shared + prose(4, 60), shared + prose(5, 80), None, "", " \n ", "Single", "single",
             prose(6, 9000), "ab " * 400, "x" * 900]
    out = [(i, t, "extra") for i, t in enumerate(texts)]
    return out + [out[0], (None, prose(7, 80), None), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_line_cleaning_counts(docs, rows, none):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in line_cleaning.clean_lines(docs).collect())
    want = Counter()
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
             len(words) < 50 or 100 * len(repeated) > 50 * len(words)] += 1
    assert got == want
    assert line_cleaning.clean_lines(none).count() == 0


def test_line_cleaning_cuts_bad_lines(spark):
    good = prose(8, 200)
    bad = "home | about | contact | news\nEVERYTHING MUST GO NOW!!\nWe use cookies here.\n"
    got = line_cleaning.clean_lines(spark.createDataFrame([(1, bad + good), (2, bad * 20)], "doc_id long, text string"), cleaned="text").orderBy("doc_id").collect()
    assert got[0].text == good and got[0].kept and got[0].n_failed_lines == 3
    assert not got[1].kept


def test_a_sentence_may_mention_boilerplate(spark):
    # Made up sentences around common phrases.
    sentence = prose(8, 75).replace("\n", "") + " Visitors must sign in at the desk. Many criticised the privacy policy. " + prose(9, 75).replace("\n", "")
    rows = [(1, sentence), (2, "Visitors must sign in at the desk.\n" + prose(8, 60)), (3, "Sign in | Read more\nAlle Rechte vorbehalten.\n" + prose(8, 60))]
    got = {r.doc_id: (r.n_failed_lines, r.kept) for r in line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (0, True), 2: (0, True), 3: (2, True)}


def test_benchmark_overlap(spark, docs, rows):
    items = [(1, prose(3, 150)[30:260]), (2, "SINGLE"), (3, None), (4, "--"), (4, prose(2, 90)[50:190]), (None, "changed")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = Counter()
    for doc_id, text, _ in rows:
        words, hit, named = word.findall(lowered(text)), set(), set()
        for item, body in items:
            own = word.findall(lowered(body))
            for w in [own[i : i + 10] for i in range(max(1, len(own) - 9))] if own else []:
                for i in range(len(words) - len(w) + 1):
                    if words[i : i + len(w)] == w:
                        hit.update(range(i, i + len(w)))
                        named |= {str(item)} - {"None"}
        want[doc_id, len(words), len(hit), ",".join(sorted(named))] += 1
    for portion in (1_000_000, 20):
        found = benchmark_overlap.find_benchmark_passages(docs, bench, portion_words=portion).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids)) for r in found) == want
    assert benchmark_overlap.find_benchmark_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_huge_benchmark_items_are_cut_with_an_overlap(spark):
    text = prose(11, 400)
    parts = list(benchmark_overlap._cut_item(text, 10, 60))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = lambda t: {tuple(words(t)[i : i + 10]) for i in range(len(words(t)) - 9)}
    assert len(parts) > 5 and max(len(words(p)) for p in parts) <= 60 and set.union(*map(windows, parts)) == windows(text)
    many = " ".join(f"w{i}" for i in range(9000))
    bench = spark.createDataFrame([("small", prose(12, 30)), ("huge", many)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x " + " ".join(f"w{i}" for i in range(2990, 3020)) + " y"), (2, prose(12, 30)), (3, "w1 w3 " * 9)],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in benchmark_overlap.find_benchmark_passages(docs, bench, portion_words=3000).collect()}
    assert found == {1: (30, ["huge"]), 2: (30, ["small"]), 3: (0, [])}
    assert benchmark_overlap.find_benchmark_passages(docs.where("false"), bench.limit(1)).count() == 0


def test_near_duplicates(docs, rows, none):
    sets = []
    for _, text, _ in rows:
        w = WORD.findall(lowered(text))
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicates.near_duplicates(docs, words=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert sum(r.keeper for r in found) == len(set(group))
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    words = prose(9, 40).split()
    rng = random.Random(3)
    texts = {" ".join(rng.choice(words) if rng.random() < 0.06 else w for w in words) for _ in range(150)}
    data = list(enumerate(sorted(texts)))
    sets = [set(zip(t.lower().split(), t.lower().split()[1:])) for _, t in data]
    edges = [(a, b) for a, b in itertools.combinations(range(len(data)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = list(range(len(data)))
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicates(spark.createDataFrame(data, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_components(spark):
    path = [(i, i + 1) for i in range(30)] + [(100, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**dict.fromkeys(range(31), 0), 100: 100, 101: 100}


def test_repeated_passages(docs, rows, none):
    data = [(t or "").encode() for _, t, _ in rows]
    length = 120
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for (doc_id, *_), d in zip(rows, data):
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        want[doc_id, len(d), int(gone.sum()), int(np.count_nonzero(np.diff(np.append(False, gone).astype(int)) == 1)), left] += 1
    for many in (1, 20_000):
        found = repeated_passages.remove_repeated_passages(docs, length=length, cleaned="left", many_snippets=many).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.left)) for r in found) == want
    assert all(r.kept_sha256 == hashlib.sha256(r.left).hexdigest() for r in found)
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_partial_matching(docs, rows):
    held_out = F.col("doc_id") % 3 == 1
    found = partial_matching.score_texts(docs, held_out).collect()
    learned = Counter(t for i, x, _ in rows if i is None or i % 3 != 1 for t in [*WORD.findall(lowered(x)), None])
    total, kinds = sum(learned.values()), len(learned)
    want = Counter()
    for doc_id, text, _ in rows:
        tokens = [*WORD.findall(lowered(text)), None]
        base = sum(math.log10((learned[t] + 1) / (total + kinds + 1)) for t in tokens)
        want[doc_id, len(tokens), sum(t in learned for t in tokens), round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 and r.train_tokens == total for r in found)


def test_passages_around_one_anchor_with_many_neighbours(spark):
    # Every text has the same short string in the middle, and a passage that another text repeats on either side or over both.
    middle, near = "the very same middle of all texts", [prose(20 + i, 60)[:230] for i in range(8)]
    texts = [prose(40 + i, 9) + near[i % 4] + middle + near[4 + i // 4] + prose(60 + i, 9) for i in range(16)]
    length = 150
    count = Counter(t[i : i + length] for t in map(str.encode, texts) for i in range(len(t) - length + 1))
    want = {}
    for k, t in enumerate(map(str.encode, texts)):
        want[k] = len({j for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for j in range(i, i + length)})
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for many in (1, 20_000):
        assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeated_passages(data, length=length, many_snippets=many).collect()} == want


@pytest.mark.parametrize("subtree_strings", [0, 40, 4_000_000])
def test_scores_equal_plain_partial_matching(spark, docs, rows, subtree_strings):
    order, short = 4, [r for r in rows if r[0] != 10]
    symbols = lambda t: [0xFE] * order + list(" ".join(WORD.findall(lowered(t))).encode()) + [0xFF]
    after = [Counter() for _ in range(order + 1)]
    for doc_id, text, _ in short:
        s = symbols(text)
        for i in range(order, len(s) if doc_id is None or doc_id % 3 != 1 else 0):
            for k in range(order + 1):
                after[k][tuple(s[i - k : i + 1])] += 1
    follows: dict[tuple, dict] = {}
    for level in after:
        for string, n in level.items():
            follows.setdefault(string[:-1], {})[string[-1]] = n

    def score(text: str | None) -> float:
        s, bits = symbols(text), 0.0
        for i in range(order, len(s)):
            out: set[int] = set()
            for k in range(order, -1, -1):
                known = {b: n for b, n in follows.get(tuple(s[i - k : i]), {}).items() if b not in out}
                if known:
                    bits += math.log10((known.get(s[i]) or len(known)) / (sum(known.values()) + len(known)))
                    if s[i] in known:
                        break
                    out |= set(known)
            else:
                bits -= math.log10(256 - len(out))
        return bits

    data = docs.where("doc_id is null or doc_id <> 10")
    found = partial_matching.score_texts(data, F.col("doc_id") % 3 == 1, order, subtree_strings=subtree_strings).collect()
    key = lambda pair: (pair[0] is None, pair)
    got = sorted(((r.doc_id, r.score) for r in found), key=key)
    want = sorted(((doc_id, score(text)) for doc_id, text, _ in short), key=key)
    assert [g[0] for g in got] == [w[0] for w in want] and np.allclose([g[1] for g in got], [w[1] for w in want], atol=1e-3)


def test_byte_probabilities_add_up_to_one():
    text = [0xFE, 0xFE, 0xFE, *b"abracadabra alakazam abra", 0xFF]
    grams = Counter(int.from_bytes(bytes(text[i : i + 4]), "big") for i in range(len(text) - 3))
    pairs = np.zeros((256, 256))
    for g, n in grams.items():
        pairs[(g >> 8) & 255, g & 255] += n
    for context in (b"abr", b"zbr", b"xyz"):
        ending = {g: n for g, n in grams.items() if (g >> 8) & 0xFFFF == int.from_bytes(context[1:], "big")}
        keys = np.array(sorted({int.from_bytes(context + bytes([s]), "big") for s in range(256)} | set(ending)))
        score = partial_matching.escape_probabilities(keys, np.array([ending.get(k, 0) for k in keys]), 3, pairs)
        assert abs(sum(10 ** s for k, s in zip(keys, score) if k >> 8 == int.from_bytes(context, "big")) - 1) < 1e-9


def test_licence_notices(spark):
    # Made up texts around real notice wordings.
    texts = [(1, "Some text here.\nreleased under the MIT license\nMore text."), (2, "The license plate was under the car."), (3, None), (4, "")]
    found = {r.doc_id: [n.licence for n in r.notices] for r in
             licence_notices.find_licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: [], 4: []}


def test_licence_texts_headers_and_mentions(spark):
    # Made up texts around real licence wordings.
    header = ("This {0} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {1}General Public License as "
              "published by\nthe Free Software Foundation; either version {2} of the License, or\n(at your option) any later version.")
    whole = dict(licence_notices.NOTICES[::-1])
    texts = {
        "MIT": [whole["MIT"], whole["MIT"].split("\n\n")[0], "This project is licensed under the MIT License.",
                "We wrote it in a week, and it is released under the MIT License, so do with it what you like."],
        "ISC": [whole["ISC"], "// " + whole["ISC"].split("\n\n")[0].replace("\n", "\n// ")],
        "GPL-2.0-or-later": [header.format("program", "", 2)], "GPL-3.0-or-later": [header.format("program", "", 3)],
        "LGPL-3.0-or-later": [header.format("library", "Lesser ", 3)], "AGPL-3.0-or-later": [header.format("program", "Affero ", 3)],
        **{name: [f"Copyright 2020 Someone\n\n{whole[name]}\n\nThe end."] for name in
           ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0")},
    }
    rows = [(name, text) for name, own in texts.items() for text in own]
    found = licence_notices.find_licence_notices(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.name, [n.licence for n in r.notices]) for r in found] == [(name, [name]) for name, _ in rows]


def test_secrets(spark):
    # Made up credentials.
    rng = random.Random(5)
    blob = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=48))
    texts = [(1, "é Token: 'abc' PASSWORD = hunter22 x"), (2, "AKIA" + "Z" * 16 + " and " + "0a" * 14), (3, f"key {blob} end"),
             (4, "q1Q" + "q" * 36), (5, None), (6, "")]
    scanned = secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: ([tuple(s) for s in r.secrets], r.clean) for r in
           scanned.withColumn("clean", secret_scan.redact(F.col("text"), F.col("secrets"))).collect()}
    assert got[1] == ([("assign", 15, 34)], "é Token: 'abc' [secret] x")
    assert got[2][0] == [("access", 0, 20), ("hex", 25, 53)]
    assert got[3] == ([("random", 4, 52)], "key [secret] end")
    assert got[4][0] == [] and got[5] == ([], None) and got[6] == ([], "")


def test_secrets_in_letters_of_one_case_and_digits(spark):
    # Made up credentials, and words that only look like one.
    rng = random.Random(6)
    lower = "abcdefghijklmnopqrstuvwxyz0123456789"
    texts = [(i, "".join(rng.choices(lower if i % 2 else lower.upper(), k=32))) for i in range(40)]
    texts += [(i, f"release-notes-for-version-{i}") for i in range(40, 60)]
    found = secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sum([tuple(s) for s in r.secrets] == [("random", 0, 32)] for r in found if r.doc_id < 40) >= 38
    assert not any(r.secrets for r in found if r.doc_id >= 40)


def test_chat_format_round_trip(spark):
    # Made up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "</s>\n<|assistant|>\nhi <\\|"), (1, 1, "assistant", "a<\\/s>b<"), (2, 0, "assistant", None), (2, 0, "assistant", None),
             (3, 5000, "user", "far"), (3, 1, "system", ""), (None, None, None, "x")]
    data = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(data).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learned = "".join(x for _, role, x in own if role == "assistant")
        r = found[conv]
        assert r.n_turns == len(own) and r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [found[c].in_order for c in (1, 2, 3, None)] == [True, False, False, False]


def test_token_allocation():
    ends, fields = np.array([2, 5, 9]), np.array([3, 3, 9])
    assert token_counts.allocate(ends, fields, "first").tolist() == [2, 0, 1]
    assert token_counts.allocate(ends, fields, "last").tolist() == [1, 0, 2]
    assert token_counts.allocate(ends, fields, "largest").tolist() == [1, 0, 2]


def test_token_counts_add_up(docs):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    found = token_counts.count_tokens_by_field(docs, ["n_words", "text"], ranks, keep=["text"]).collect()
    assert all(r.n_tokens == r.n_words_tokens + r.text_tokens for r in found)
    assert all(r.text_tokens == len((r.text or "").replace("ab", "a").encode()) for r in found)


def test_long_white_space_is_encoded_like_short():
    ranks = {bytes([i]): i for i in range(256)} | {t: 256 + k for k, t in enumerate([b"  ", b"    ", b" \n", b"\n\n", b" a", b"   ", "\u3000".encode()[:2]])}
    short_runs = token_counts.Encoder(ranks, re.compile(f"[{token_counts.WHITE_SPACE}]{{3,}}"))
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice(["a", "b", "1", ".", " ", " ", " ", "\n", "\t", "\u3000", "\x1c", "é"]) for _ in range(rng.randint(0, 40)))
        assert short_runs.tokens(text).tolist() == short_runs.split.encode(text, disallowed_special=())
    assert len(token_counts.Encoder(ranks).tokens(" " * 2_000_000 + "a")) == 500_001


def test_tokens_of_sections(spark):
    ranks = {bytes([i]): i for i in range(256)}
    texts = ["one\n\ntwo\n \n\nthree", "\n\n", "", None, "é", "a\n\n", " " * 1_200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.section_tokens for r in token_counts.count_tokens_by_field(docs, ["doc_id", "text"], ranks, sections="text").collect()}
    assert got == {0: [5, 7, 5], 1: [2], 2: [0], 3: [0], 4: [2], 5: [3], 6: [1_200_000]}
    assert token_counts.count_tokens_by_field(docs.where("false"), ["text"], ranks).count() == 0


def test_source_mixing_tells_toxic_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    found = source_mixing.mix_sources(docs, docs, labels.where("doc_id % 4 <> 0")).join(labels, "doc_id").where("doc_id % 4 = 0").toPandas()
    right = (found.rate < 0.5) == (found.toxic == 1)
    assert right.mean() > 0.9 and (found.rate >= 0).all()


def test_corpus_loses_toxic_documents_only(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    labels.where("doc_id % 4 <> 0").write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{root}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.mix(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert left.where("rate <= 0").count() == 0
    judged = labels.where("doc_id % 4 = 0").join(left.select("doc_id", "rate"), "doc_id", "left").toPandas()
    gone = judged.rate.isna()
    assert gone[judged.toxic == 1].mean() > 0.85
    assert gone[judged.toxic == 0].mean() < 0.01


def test_document_rates_give_each_domain_its_share(spark, data_dir):
    found = source_mixing.document_rates(spark, f"{data_dir}/sf0.1")
    tokens = F.col("rate") * F.col("n_tokens")
    got = found.agg(*((F.sum(tokens * F.col("domain_posteriors")[d]) / F.sum(tokens)).alias(d) for d in source_mixing.SHARES)).first()
    assert {"good", "poor", "toxic"} == set(source_mixing.SHARES) and sum(source_mixing.SHARES.values()) == pytest.approx(1)
    assert got.asDict() == pytest.approx(source_mixing.SHARES, abs=0.005)


def test_source_mixing_without_labels(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.rate for r in source_mixing.mix_sources(docs, docs, labels).collect()} == {1.0}
    assert source_mixing.mix_sources(none, none, labels).count() == 0


def test_pipeline_on_odd_rows(spark, tmp_path):
    # Made up documents with columns named like those of the operators.
    texts = [prose(1, 120), prose(1, 120), prose(2, 90), "A short but proper sentence.", None, "", " ", prose(3, 60) + " " * 1_000_001, prose(4, 9000),
             "password = hunter22 " + prose(5, 70), prose(6, 40) + prose(7, 40)]
    form = "doc_id long, text string, rate string, kept string, keeper int, n_words string, n_hit int, n_chars long"
    docs = spark.createDataFrame([(i, t, "own", "own", i, None, 5, 0) for i, t in enumerate(texts)] + [(2, texts[2], "own", "own", 2, None, 5, 0)], form)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.where("false").write.parquet(f"{tmp_path}/empty/documents.parquet")
    for folder in ("full", "empty"):
        spark.createDataFrame([("b", prose(7, 40))], "item_id string, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/full")
    rows = {r.doc_id: r for r in got.collect()}
    assert sorted(rows) == [0, 2, 3, 7, 8, 9] and got.count() == 6
    assert set(got.columns) == set(docs.columns)
    assert {i: (r.kept, r.keeper, r.n_hit, r.rate, r.n_chars) for i, r in rows.items()} == {i: ("own", i, 5, 1.0, len(r.text)) for i, r in rows.items()}
    assert rows[9].text.startswith("[secret]")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
