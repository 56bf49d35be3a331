"""Corpus operators against plain restatements, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedtrends.llm import (ngram_join, packing, personal_data, piece_encoding, quality_rules, secret_scan, sharding,
                            substring_dedup)

SCHEMA = "doc_id long, text string, lang string, id string, row int"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeiourstln", k=pick.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = _words(1, 300), _words(2, 70)
    near = base[:150] + ["changed"] + base[151:]
    texts = [(5, " ".join(base)), (3, " ".join(base)), (9, "\n".join(near)), (4, " ".join(_words(3, 90) + passage)),
             (8, " ".join(passage + _words(4, 80))), (8, " ".join(passage + _words(4, 80))), (None, " ".join(base)),
             (10, None), (11, ""), (12, " \n\t "), (13, "One two"), (14, "one TWO"), (15, "word " * 400),
             (16, "word " * 900), (17, "é漢 " * 60 + "x" * 3000), (18, " ".join(_words(5, 6000)))]
    return spark.createDataFrame([(i, t, "en" if t else None, "clash", 1) for i, t in texts], SCHEMA).repartition(3).cache()


def _texts(docs) -> list[tuple]:
    return [tuple(r) for r in docs.select("doc_id", "text").collect()]


def _same(got, want) -> None:
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_anchors_of_a_large_batch_come_in_slices():
    text = " ".join(_words(7, 20_000))
    n = 3_500_000 // len(text)
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(range(n)), pa.array([text] * n)],
                                       names=["id", "version", "text"])
    slices = list(substring_dedup._anchors(iter([batch]), 50))
    assert max(len(set(s.column("id").to_pylist())) for s in slices) <= 1_000_000 // len(text) + 1
    assert {i for s in slices for i in s.column("id").to_pylist()} == set(range(n))


def test_repeated_passages_equal_a_scan_of_all_windows(docs):
    rows, first = [(i, (t or "").encode().split()) for i, t in _texts(docs)], {}
    for i, words in rows:
        for at in range(len(words) - 49):
            key = tuple(words[at:at + 50])
            first[key] = min(i if i is not None else 99, first.get(key, 99))
    want = []
    for i, words in rows:
        gone = set()
        for at in range(len(words) - 49):
            if i is not None and first[tuple(words[at:at + 50])] < i:
                gone |= set(range(at, at + 50))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.repeated_passages(docs)
    _same([tuple(r) for r in got.select("row.doc_id", "n_words", "n_removed", "kept_sha256").collect()], want)
    for text, digest in got.select("row.text", "kept_sha256").collect():
        assert hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest() == digest


def test_near_duplicates_equal_all_comparisons(docs):
    rows = _texts(docs)
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    least = {}
    for (i, _), g in zip(rows, group, strict=True):
        least[g] = min((v for v in (i, least.get(g)) if v is not None), default=None)
    _same([tuple(r) for r in ngram_join.near_duplicates(docs).collect()],
          [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)])


def test_short_texts_are_linked_wherever_they_stand(spark):
    rows = [(1, "one two"), (2, " ".join(_words(6, 30))), (3, "four"), (4, "One TWO"), (5, "four"), (6, "one two")]
    placed = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)  # row 6 is the last of its partition
    groups = {r["id"]: r["component_id"] for r in ngram_join.near_duplicates(placed).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 1, 5: 3, 6: 1}


def test_copies_just_below_the_similarity_hardly_meet(spark, monkeypatch):
    pick, compared, linked = random.Random(4), [], ngram_join._linked
    first = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(60):  # copies made up for the test, each with 12 words of its own
        copy = list(first)
        for at in pick.sample(range(5, 395, 5), 12):
            copy[at] = f"new{i}at{at}"
        texts.append((i, " ".join(copy)))

    def counted(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    monkeypatch.setattr(ngram_join, "FREQUENT_KEPT", 1)  # as if a large corpus had many shingles that are more frequent
    groups = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sets = [{tuple(t.split()[i:i + 5]) for i in range(396)} for _, t in texts]
    assert all(100 * len(x & y) < 75 * len(x | y) for i, x in enumerate(sets) for y in sets[:i])
    assert all(r["id"] == r["component_id"] for r in groups)
    assert compared[-1] < len(texts)


def test_packing_is_gapless_and_near_its_bound(docs):
    rows = packing.packed_sequences(docs).toPandas()
    assert (rows.groupby("sequence_id").length.sum() <= 2048).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert (rows.piece == 0).sum() == docs.count()
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) + 2


def test_bins_needed_is_a_lower_bound():
    pick = np.random.default_rng(0)
    assert packing.bins_needed(np.array([60, 60, 60]), 100) == 3
    for _ in range(50):
        lengths = pick.integers(1, 100, pick.integers(1, 60))
        assert packing.bins_needed(lengths, 100) <= len(packing.fit_decreasing(lengths, 100)[2])


def test_encoders_equal_their_libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder, pick = os.environ["TOKENIZER_DIR"], random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "漢", "　", "23", "'s", "\x1c", "\x00", "▁", "<s>", "😀", "aaaa", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(2000)] + ["a" * 3000, "ab" * 2000]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        model = file.read()
    library = Tokenizer.from_str(model)
    assert packing.WordEncoder(model).encode(texts) == [
        np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    assert piece_encoding.MergeRounds(model).encode(texts) == SentencePieceProcessor(model_proto=model).encode(texts)


def test_known_forms_equal_plain_patterns():
    # Pieces of made-up credentials and addresses.
    parts = ["a", "b1", ".", "@", "+", "1", "12", "255", " ", "-", "(", "192.168.1.1", "4111 1111 1111 1111", "token", "=",
             "abcdef0123456789", "AKIA", "ABCDEFGHIJKLMN0"]
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in personal_data.known_forms(text) if s[0] == "email"] == emails
        keys = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [s[1:] for s in secret_scan.known_forms(text, text.lower().encode()) if s[0] == "hex"] == keys


def test_random_strings_are_novel_and_names_are_not(spark):
    # Made-up credentials.
    rows = [(1, "the password for it is hR7xQ2mZk9LpW4sTq8Yv and more"), (2, "the password page is documentation_page1 here")]
    found = {r["id"]: r["spans"] for r in secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [s["kind"] for s in found[1]] == ["novel"] and found[2] == []


def test_values_directly_after_their_names_are_measured(spark):
    # Made-up credentials.
    keys = ["hR7xQ2mZk9LpW4sTq8Yv", "hRqxQbmZkvLpWdsTqgYv", "qxvkzjwpyhgbfdqmzrtc"]
    forms = ["pwd={}", "SECRET_KEY={}", "export AWS_SECRET_ACCESS_KEY={}", "private_key={} # old", "secrets:\nDB_PASSPHRASE={}",
             "secret_key:{}", "the passphrase is {} for now", "the credential DATABASE_ADMINISTRATION_KEY={}"]
    rows = [(i, form.format(key), key) for i, (form, key) in enumerate((f, k) for f in forms for k in keys)]
    rows += [(100 + i, f"the password {word} is here", "") for i, word in enumerate(("infrastructure", "Zusammenarbeit"))]
    found = {r["id"]: r["spans"] for r in secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id int, text string, key string")).collect()}
    for i, text, key in rows:
        assert [s["kind"] for s in found[i]] == ["novel"] * bool(key), text
        assert all(text[s["start"]:s["end"]].endswith(key) for s in found[i])


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up members; the last number has no known form.
    rows = [(i, f"as agreed member contact user{i}@mail.example for more") for i in range(40)]
    rows += [(99, "as agreed member contact ID-7733-1920 for more"), (100, "in room 20261 we met"), (101, None)]
    found = {r["id"]: [s["kind"] for s in r["spans"]]
             for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[99] == ["context"] and found[100] == [] and found[101] == [] and found[5] == ["email"]


def test_found_identifiers_reveal_further_contexts(spark):
    # Made-up members; no address ever stands after "badge holder".
    rows = [f"as agreed member contact user{i}@mail.example for more" for i in range(60)]
    rows += [f"as agreed member contact M-7733-10{i} for more" for i in range(8)]
    rows += [f"the badge holder M-7733-10{i} came in" for i in range(8)] + ["the badge holder M-9911-2244 came in"]
    rows += [f"in invoice number 2026-55{i} we wrote" for i in range(10, 20)]
    found = {r["id"]: [s["kind"] for s in r["spans"]] for r in personal_data.personal_spans(
        spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()}
    assert found[76] == ["context"] and all(found[i] == [] for i in range(77, 87))


def test_long_identifiers_are_found_to_their_end(spark):
    # Made-up members and a made-up session token.
    token = "s-" + "7391ab" * 50
    rows = [f"as agreed member contact user{i}@mail.example for more" for i in range(40)] + [f"our member contact {token}, he said"]
    found = personal_data.personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    assert [tuple(s) for s in found.filter("id = 40").first()["spans"]] == [("context", 19, 19 + len(token))]


def test_quality_counts_equal_plain_counts(docs):
    for r in quality_rules.quality_verdicts(docs).collect():
        text = r["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_every_language_is_compared_with_all_of_its_words(spark):
    # 600 made-up languages of one short document each, whose words occur once.
    rows = [(i, " ".join(f"{w}{i}" for w in dict.fromkeys(_words(i, 90))), f"l{i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    references = quality_rules.language_references(docs, "text", "lang")
    assert len(references) == 600
    for _, text, lang in rows[::50]:
        n = len(text.split())
        common = min(n, quality_rules.COMMON_WORDS)
        assert references[lang][2].tolist() == [1] * common + [n - common]
    assert quality_rules.quality_verdicts(docs).filter("kept").count() == 600


def test_no_document_vouches_for_itself(spark):
    pick, common = random.Random(4), _words(1, 40)
    rows = [(i, " ".join(pick.choices(common, k=80)), "en") for i in range(300)]
    # Made-up junk: the only text of its language, and one with a common label. The only text without a label is fine.
    junk = [" ".join("".join(pick.choices("#*$%&|<>{}~^0123456789", k=6)) for _ in range(90)) for _ in range(2)]
    rows += [(1000, junk[0], "zz"), (1001, junk[1], "en"), (1002, rows[1][1], None), (1003, rows[0][1], "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rejected = {r[0] for r in quality_rules.quality_verdicts(docs).filter("not kept and not base_failed").select("row.doc_id").collect()}
    assert rejected == {1000, 1001}
    only = quality_rules.quality_verdicts(docs.filter("doc_id = 5")).first()
    assert only["character_distance"] == only["word_distance"] == 0


def _placed(spark, tree, grown):
    """4000 made-up rows, among them null and repeated ids and null texts."""
    rows = spark.range(4000).select(F.when(F.col("id") > 5, F.col("id") - F.col("id") % 2).alias("doc_id"),
                                    F.when(F.col("id") % 3 > 0, F.lit("é")).alias("text"), F.lit(1).alias("shard"))
    return sharding.sharded(rows, tree, grown).toPandas()


def test_only_the_new_shard_gains_rows(spark):
    tree = sharding.even_tree(18)
    placed = _placed(spark, tree, sharding.with_new_region(tree, 18))
    moved = placed[placed.shard != placed.grown_shard]
    assert set(moved.grown_shard) == {18} and 100 < len(moved) < 350
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard").slot)
    assert placed.groupby("shard").size().between(130, 320).all() and placed.shard.nunique() == 18
    assert set(zip(placed["size"], placed.text_crc32, strict=True)) == {(1, 0), (3, zlib.crc32("é".encode()))}
    assert (placed.dropna(subset="id").groupby("id").shard.nunique() == 1).all()


def test_rows_move_only_into_the_region_and_rack_that_grow(spark):
    tree = [[{0: 1.0, 1: 1.0}, {2: 1.0, 3: 1.0}], [{4: 1.0, 5: 1.0}, {6: 2.0}]]
    placed = _placed(spark, tree, [[{0: 3.0, 1: 1.0}, tree[0][1]], tree[1]])
    moved = placed[placed.shard != placed.grown_shard]
    assert set(moved.grown_shard) <= {0, 1, 2, 3}
    # Within the region, rows move to the heavier rack; within that rack, to the heavier shard.
    assert set(moved[moved.shard.isin([2, 3])].grown_shard) == {0, 1}
    assert set(moved[moved.shard.isin([0, 1])].grown_shard) == {0}
    shares = placed.grown_shard.value_counts(normalize=True)
    assert abs(shares[[0, 1, 2, 3]].sum() - 0.6) < 0.05 and abs(shares[6] - 0.2) < 0.04


def test_exchanges_leave_few_sequences_and_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SIZE", 40)
    pick = random.Random(8)
    items = spark.createDataFrame([(i, pick.choice((34, 35, 51, 20, 7))) for i in range(600)], "id int, length long")
    rows = packing.best_fit(items, 100).toPandas()
    assert sorted(rows.id) == list(range(600))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 100
    lengths = rows.length.to_numpy()
    assert rows.sequence_id.nunique() <= 1.02 * len(packing.fit_decreasing(lengths, 100)[2]) + 1


def test_empty_tables_give_empty_results(docs):
    none = docs.filter("false")
    for result in (substring_dedup.repeated_passages(none), ngram_join.near_duplicates(none), packing.packed_sequences(none),
                   quality_rules.quality_verdicts(none), secret_scan.secret_spans(none), personal_data.personal_spans(none),
                   piece_encoding.encoded_texts(none), sharding.sharded(none, sharding.even_tree(4), sharding.even_tree(5))):
        assert result.count() == 0


def test_long_texts_take_time_in_proportion():
    # Made-up texts in which every place could start a search to the end.
    began = time.monotonic()
    for text in ("the token was " * 70_000, "token=" * 170_000, "password: Zx9q8w7e6r5t4y3u " * 37_000):
        secret_scan._novel(text, secret_scan.known_forms(text, text.lower().encode()), 0.45, secret_scan.Novelty())
    for text in ("1" + '"' * 1_000_000, "(1" * 500_000, "@a" * 500_000):
        personal_data._candidates(text, personal_data.known_forms(text))
    assert time.monotonic() - began < 30
