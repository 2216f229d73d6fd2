"""Document operators on small tables that hold odd rows, against brute-force versions and round trips."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starframe.llm import (
    byte_repeats, fingerprint, language_model, matrices, mixing, packing, quality, repeats, simhash, surrogates, word_repeats,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, kept string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: null, empty, blank, very long, copied and nearly copied texts."""
    shared = prose(1, 70)
    return [
        None, "", " \n\t", "one", "a" * 3000, shared, shared, f"{prose(2, 40)} {shared} {prose(3, 40)}",
        shared.replace("alpha", "ALPHA", 1), "é汉 " * 300, prose(4, 6000), f"x {shared}\n{shared}", prose(5, 60),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "en" if n % 3 else None, "s", 7, "clash") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[5], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def unique(docs, texts):
    return docs.filter("doc_id is not null").dropDuplicates(["doc_id"])


def test_operators_take_odd_rows_and_empty_tables(docs):
    held_out = F.col("doc_id") % 7 == 2
    judged = lambda d: (lambda r: quality.judge(r, quality.adaptive_limits(r)))(quality.rates(quality.measure(d)))
    for run, rows in (
        (fingerprint.edit_likeness, 15), (packing.pack_documents, None), (matrices.id_matrices, None), (judged, 15),
        (lambda d: surrogates.replace_personal_data(d, "k"), 15), (byte_repeats.remove_repeated_bytes, 15),
        (lambda d: language_model.score_texts(d, held_out), 15), (word_repeats.remove_repeated_words, 15),
        (simhash.near_duplicates, 15), (lambda d: mixing.mix_documents(d, {"lang": F.col("lang")}), None),
    ):
        found = run(docs).collect()
        assert rows is None or len(found) == rows
        assert run(docs.limit(0)).count() == 0


def test_simhash_groups_equal_all_pairs(unique, texts):
    out = {r.doc_id: r for r in simhash.near_duplicates(unique).collect()}
    bits = [int(out[n].fingerprint, 16) for n in range(len(texts))]
    label = list(range(len(bits)))
    for _ in label:
        label = [min(label[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(bits))]
    assert [out[n].component_id for n in range(len(texts))] == label
    assert bits[0] == bits[1] == 0
    assert simhash.one_per_group(unique).count() == len(set(label))


def test_masks_cover_every_pair_within_the_radius():
    rng = np.random.default_rng(3)
    for fixed in (0, simhash.covering_masks(4)[6]):
        free = [i for i in range(64) if not fixed >> i & 1]
        masks = simhash.covering_masks(4, fixed)
        for _ in range(500):
            change = sum(1 << int(i) for i in rng.choice(free, 4, replace=False))
            assert any(not m & change for m in masks)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 16)
    bits = [1 << i for i in range(40)] + [(1 << 63) - 1]
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    links = simhash.near_links(frame, 4).collect()
    joined = {bits[0]}
    for _ in range(40):
        joined |= {x for r in links if r.a in joined or r.b in joined for x in (r.a, r.b)}
    assert joined == set(bits[:40])


def test_repeated_words_equal_brute_force(unique, texts):
    seen, out = set(), {r.doc_id: r for r in word_repeats.remove_repeated_words(unique).collect()}
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen |= set(windows)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (out[n].n_words, out[n].n_removed, out[n].kept) == (len(words), len(gone), kept)


def test_repeated_bytes_equal_brute_force(unique, texts):
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i : i + 100] for b in raw for i in range(len(b) - 99))
    for r in byte_repeats.remove_repeated_bytes(unique, window=100).collect():
        b = raw[r.doc_id]
        gone = {i + k for i in range(len(b) - 99) if count[b[i : i + 100]] > 1 for k in range(100)}
        assert (r.n_bytes, r.n_removed) == (len(b), len(gone))
        assert bytes(r.kept) == bytes(c for i, c in enumerate(b) if i not in gone)


@pytest.fixture
def crowded(spark, texts, monkeypatch):
    """Many texts, made up for the tests, that hold one passage with different words around it; matchers take small groups only."""

    def limited(match):
        def run(batches):
            held = list(batches)
            sizes = Counter(a for b in held for a in b.column("anchor").to_pylist())
            assert max(sizes.values(), default=0) <= 4
            yield from match(iter(held))

        return run

    for module in (byte_repeats, word_repeats):
        monkeypatch.setattr(module, "_match", lambda window, own=module._match: limited(own(window)))
    monkeypatch.setattr(repeats, "GROUP_PASSAGES", 4, raising=False)
    near = [f"{prose(n, 30)} {prose(90 + n % 3, 9)} {prose(1, 70)} {prose(80 + n % 4, 15)} {prose(50 + n, 30)}" for n in range(30)]
    found = [*texts, *near]
    return found, spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")


def test_words_of_a_very_common_passage_equal_brute_force(crowded):
    test_repeated_words_equal_brute_force(crowded[1], crowded[0])


def test_bytes_of_a_very_common_passage_equal_brute_force(crowded):
    test_repeated_bytes_equal_brute_force(crowded[1], crowded[0])


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 60):
        x = rng.integers(1, 4, size)
        assert byte_repeats.suffix_order(x).tolist() == sorted(range(size), key=lambda i: x[i:].tolist())


def test_packed_pieces_give_every_token_once(unique, texts):
    from tokenizers import Tokenizer

    from starframe.llm.tokens import tokenizer_spec

    plain = Tokenizer.from_str(tokenizer_spec())
    want = {n: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for n, t in enumerate(texts)}
    pieces = packing.pack_documents(unique).orderBy("doc_id", "start").collect()
    got = {n: [] for n in want}
    windows = {}
    for p in pieces:
        assert p.start == len(got[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length, p.window_tokens))
    assert got == want
    for parts in windows.values():
        ends = [a + n for a, n, _ in sorted(parts)]
        assert [a for a, _, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= parts[0][2]
    rows = matrices.id_matrices(unique, width=256).collect()
    back = {}
    for r in rows:
        ids, at = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            back.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert at[a:b].tolist() == list(range(b - a))
    assert {d: [i for s in sorted(p) for i in p[s]] for d, p in back.items()} == want


def test_packing_in_small_blocks_and_batches_loses_nothing(unique, texts, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5_000)
    monkeypatch.setattr(packing, "BATCH_WINDOWS", 2)
    test_packed_pieces_give_every_token_once(unique, texts)


def test_encoder_forgets_rare_words_only():
    from tokenizers import Tokenizer

    from starframe.llm.tokens import WordTokens, tokenizer_spec

    encoder, plain, encoded = WordTokens(tokenizer_spec(), remembered=40), Tokenizer.from_str(tokenizer_spec()), []
    encode = encoder._encode
    encoder._encode = lambda words: encoded.extend(words) or encode(words)
    for n in range(200):
        text = f"frequent rare{n}, frequent"
        assert encoder.ids(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) + len(encoder.older) <= 40
    assert encoded.count(b"frequent") == 1 and len(encoded) == 201


def test_best_fit_takes_the_row_with_least_room():
    rows = matrices.best_fit([6, 5, 3, 4, 25], 10)
    assert sorted(sum(n for *_, n in r) for r in rows) == [3, 10, 10, 10, 10]


def test_mixture_follows_weights_and_hands_on_shortages(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), ("b", "z", 1000)], "d string, s string, tokens long")
    weights = {("a",): 1.0, ("b",): 1.0, ("a", "x"): 1.0, ("a", "y"): 1.0}
    out = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], weights, 160, 1, 1.0).collect()}
    assert out == pytest.approx({"x": 70, "y": 10, "z": 80})
    out = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], weights, 400, 1, 1.0).collect()}
    assert out == pytest.approx({"x": 100, "y": 10, "z": 290})


def test_surrogates_keep_identity_format_and_gender(spark):
    # All names, numbers and addresses are made up for this test.
    rows = [
        (1, "Ann.Lee@mail.example.com ann.lee@mail.example.com +1 (523) 555-1055 (523) 555-1055"),
        (2, "Mr. John Smith and Mrs. Mary Jones at 10.0.0.1 with 4111 1111 1111 1111"), (3, "clean text, 12 of 345"),
    ]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    mail, again, *phones = out[1].split(" ")
    assert mail == again and "ann" not in out[1].lower() and phones[1:3] == phones[3:] and "555-1055" not in out[1]
    words = out[2].split(" ")
    assert words[0] == "Mr." and words[1].endswith("no") and words[5].endswith("na") and "Smith" not in out[2]
    card = [int(c) for c in "".join(words[-4:])]
    assert sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(card))) % 10 == 0
    assert out[3] == rows[2][1]


def test_a_person_has_one_surrogate(spark):
    # The people are made up for this test.
    rows = [
        (1, "Mr John Smith came. Then Mr Smith and Dr Smith spoke; Smith's hat, SMITH and John stayed, blacksmith Smithson too."),
        (2, "Smith without a title at 10.0.0.1"), (3, "Prof. Mary Jones met Ms Jones and Mrs Mary Hill."),
    ]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    john, smith = out[1].text.split(" ")[1:3]
    assert john.endswith("no") and smith.endswith("no") and john != smith
    assert out[1].text == (
        f"Mr {john} {smith} came. Then Mr {smith} and Dr {smith} spoke; {smith}'s hat, {smith.upper()} and {john} stayed, blacksmith Smithson too."
    )
    assert out[1]._mentions == 7 and out[2].text.startswith("Smith without") and out[2]._mentions == 1
    mary, jones = out[3].text.split(" ")[1:3]
    assert mary.endswith("na") and out[3].text.startswith(f"Prof. {mary} {jones} met Ms {jones} and Mrs {mary} ")


def test_secrets_are_replaced_in_any_case(spark):
    # The secret is made up for this test.
    secret = "9c41e07b5d2fa8360be19d74c2f5a683"
    row = (1, f'token = "{secret}" TOKEN = "{secret.upper()}"')
    text = surrogates.replace_personal_data(spark.createDataFrame([row], "doc_id long, text string"), "k").first().text
    lower, upper = text.split('"')[1::2]
    assert lower != secret and len(lower) == len(secret) and upper == lower.upper() and lower == lower.lower()


def test_fingerprints_follow_edits(unique, texts):
    out = {r.doc_id: r for r in fingerprint.edit_likeness(unique).collect()}
    assert out[5].fingerprint == out[6].fingerprint and out[5].near_next == 1.0
    n = len(texts[12]) // 4
    assert out[12].edited_sha256 == hashlib.sha256(texts[12][: len(texts[12]) - n].encode()).hexdigest()
    long = prose(9, 500).encode()
    moved = long[len(long) // 2 :] + long[: len(long) // 2]
    assert fingerprint.likeness(fingerprint.order_minhash(long), fingerprint.order_minhash(moved)) < 0.9


def test_model_is_normalised_and_beats_word_counts(spark):
    rng = np.random.default_rng(7)
    rows = [(n, " ".join(WORDS[int(a) // 2 * 2 + k] for a in rng.integers(0, 18, 40) for k in (0, 1))) for n in range(200)]
    out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2)
    totals = out.filter("held_out").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert totals.s > 0.75 * totals.b
    pairs = spark.createDataFrame([(n, (n + 1) % 6, 50) for n in range(6)], "context int, target int, n long")
    network = language_model.train(pairs, 7)
    table = np.array([[10 ** network.log10(np.array([a]), np.array([b])) for b in range(7)] for a in range(7)])
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4)
    assert all(table[n].argmax() == (n + 1) % 6 for n in range(6))


def test_word_counts_behind_scores_equal_brute_force(spark, unique, texts):
    out = {r.doc_id: r for r in language_model.score_texts(unique, F.col("doc_id") % 7 == 2).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    count = Counter(w for n, own in enumerate(tokens) if n % 7 != 2 for w in own)
    room = count.total() + len(count) + 1
    for n, own in enumerate(tokens):
        assert (out[n].n_tokens, out[n].n_known) == (len(own), sum(w in count for w in own))
        assert out[n].train_tokens == count.total()
        assert out[n].base_score == pytest.approx(sum(np.log10((count[w] + 1) / room) for w in own))


def test_classes_grow_with_the_corpus():
    assert language_model.own_classes(16 * 10**6) == pytest.approx(2 * language_model.own_classes(10**6), abs=2)


def test_what_a_leaf_cannot_spend_goes_to_its_siblings(spark):
    # One source holds a single long text, which does not fit its share.
    rows = [(0, "long", "w " * 5000)] + [(n, "short", "w " * 10) for n in range(1, 1001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    levels = {"source": F.col("source")}
    out = mixing.mix_documents(docs, levels, {("long",): 1.0, ("short",): 1.0}, budget=8000).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in out} == {"short": 800}


def test_counts_and_limits_of_quality_rules_equal_brute_force(spark, unique, texts):
    import re

    rated = {r.doc_id: r for r in quality.rates(quality.measure(unique)).collect()}
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = rated[n]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_limits_move_from_the_language_to_the_source_with_its_documents(spark):
    # Rates made up for the test: one source is full of symbols, the other holds none.
    def limit(size):
        rows = [("en", "code", 0.9)] * size + [("en", "prose", 0.0)] * 2000
        frame = spark.createDataFrame(rows, "lang string, source string, symbol_rate double").withColumn("base_failed", F.lit(False))
        rated = frame.withColumns({r: F.lit(0.0) for r in quality.RATES if r != "symbol_rate"})
        return {r._source: r.limit_symbol_rate for r in quality.adaptive_limits(rated).collect()}["code"]

    few, more, many = limit(50), limit(99), limit(101)
    assert few < more < many and many - more < 0.02
    assert few == pytest.approx((50 * 1.05 + 100 * 0.15) / 150)
