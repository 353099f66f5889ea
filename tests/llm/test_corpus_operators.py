"""Corpus operators against brute-force versions on small, odd rows (texts made up for the tests)."""

import os
import random
import subprocess
import sys
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cartlake.llm import (decontamination, hashing, language_id, line_dedup, near_dedup, outliers, packing,
                          personal_data, rarity, token_counts, token_files, token_ids, toxicity)
from cartlake.llm.components import connected_components
from cartlake.llm.token_ids import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value string, a string"
SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or".split(),
             "fr": "é le que ou ai eau tion ê ment aux re è oi pa vi".split()}


def prose(seed, n, lang="en"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(2, 4))) for _ in range(n))


def edited(text, places):
    words = text.split(" ")
    for i in places:
        words[i] = f"changed{i}"
    return " ".join(words)


BASE = prose(1, 300)
ODD_TEXTS = [None, "", "   \n\t ", "!!! ???", "one two", "One TWO", BASE, BASE, BASE.upper(),
             edited(BASE, [40]), edited(BASE, [40, 200]), edited(BASE, range(0, 300, 12)), prose(2, 80),
             prose(3, 20_000), "x" * 30_000, "naïve   text　with spaces <|endoftext|> tail",
             prose(4, 60, "fr"), "same line of five words\nsame line of five words\nend"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "web", 0, "v", "a") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, BASE, None, None, None, None, None), (6, BASE, "en", "web", 0, "v", "a")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    out = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in out.replace("\n", " ").replace("\t", " ").split(" ") if w]


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text):
        w = words_of(text)
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} - {()})

    sets = {i: shingles(t) for i, t in enumerate(ODD_TEXTS)}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
            assert r.kept == (r.doc_id == group[r.doc_id])
    assert near_dedup.near_duplicates(empty).count() == 0
    assert near_dedup.deduplicate(docs).columns == docs.columns


def test_repeated_lines_match_all_pairs(docs, empty):
    seen, want = [], {}
    for i, text in enumerate(ODD_TEXTS):
        kept = []
        for line in (text or "").split("\n"):
            words = set(words_of(line))
            gone = bool(words) and any(100 * len(words & s) >= 80 * len(words | s) for s in seen)
            seen += [words] if words else []
            kept += [] if gone else [line]
        want[i] = None if text is None else "\n".join(kept)
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert all(r.text == (want[r.doc_id] if r.doc_id is not None else BASE) for r in found)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_near_copies_of_a_line_are_not_compared_with_each_other(spark, monkeypatch):
    line, compared, verified = prose(8, 30), [], line_dedup._verified

    def counted(texts, pairs, percent):
        compared.append(pairs.count())
        return verified(texts, pairs, percent)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    rows = [(i, edited(line, [i % 30]) + f" own{i}") for i in range(90)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.text} == {0}
    assert 0 < sum(compared) < 10 * len(rows)


def verified_pairs(monkeypatch):
    """Numbers of pairs whose word sets are compared, one for each round."""
    compared, verified = [], line_dedup._verified

    def counted(texts, pairs, percent):
        compared.append(pairs.count())
        return verified(texts, pairs, percent)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    return compared


def test_near_copies_are_not_compared_with_each_other_when_the_earliest_line_differs(spark, monkeypatch):
    line, compared = prose(8, 30), verified_pairs(monkeypatch)
    rows = [(0, f"{line} {prose(9, 30)}")] + [(i, edited(line, [i % 30]) + f" own{i}") for i in range(1, 120)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.text} == {0, 1}
    assert 0 < sum(compared) < 10 * len(rows)


def test_lines_with_many_partners_just_below_the_limit_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PARTNERS", 1)
    r, compared = random.Random(5), verified_pairs(monkeypatch)
    bases = [prose(20 + i, 40) for i in range(3)]
    rows = [(i, edited(r.choice(bases), r.sample(range(40), r.randint(3, 7)))) for i in range(400)]
    sets = [set(text.split()) for _, text in rows]
    kept = {i for i, s in enumerate(sets) if not any(100 * len(s & t) >= 80 * len(s | t) for t in sets[:i])}
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id for x in found if x.text} == kept
    assert len(compared) == 2 and min(compared) > 0


def test_words_seen_once_come_before_those_seen_eight_times_in_a_large_vocabulary():
    common = " ".join(f"c{i}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in range(1_000_000))] + [common] * 8})
    counts = np.zeros(line_dedup.WORD_BUCKETS, np.uint32)
    for part in line_dedup._word_counts(iter([batch])):
        counts[np.asarray(part["bucket"])] += np.asarray(part["n"]).astype(np.uint32)
    data, offsets = hashing.text_bytes(pa.array([" ".join(f"w{i} c{i}" for i in range(1000))]))
    words = hashing.substring_hashes(data, *hashing.runs(data, offsets, hashing.SPACES))
    order = rarity.rare_first(counts, words, np.repeat(np.arange(1000), 2))
    assert (order[::2] % 2 == 0).mean() > 0.99


def test_short_and_unspaced_lines_are_removed_too(spark):
    rows = [(1, "Menu\n同じ行は一度だけ残す\na b c\n\np q r s"), (2, "menu\na b c d\n\np q r s t\nnew"),
            (3, "同じ行は一度だけ残す\nc b a\nx y\n  \nq r s t")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.lines_removed) for r in found.collect()} == {
        1: (rows[0][1], 0), 2: ("a b c d\n\nnew", 2), 3: ("x y\n  ", 3)}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component_id for r in found} == {
        **{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(50)}}


def encodings(name):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def test_token_table_round_trip(spark, docs, empty, tmp_path):
    token_files.write_token_table(docs, str(tmp_path / "t"), tokenizer_path("byte_bpe_50k.json"))
    rows = token_files.read_token_table(spark, str(tmp_path / "t")).orderBy("start").collect()
    want, at = encodings("byte_bpe_50k.json"), 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == want[6 if r.doc_id is None else r.doc_id] + [0]
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD_TEXTS)), 6])]
    token_files.write_token_table(empty, str(tmp_path / "e"), tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_table(spark, str(tmp_path / "e")).count() == 0


def test_byte_code_round_trip():
    values = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.decode_values(*token_files.encode_values(values[:n]), n).tolist() \
            == values[:n].tolist()


def test_full_piece_memory_keeps_what_was_met_again(monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_PIECES", 8)
    encoder = token_ids.Encoder(tokenizer_path("byte_bpe_50k.json"))
    for i in range(12):
        text = f"often seen word{i} other{i} third{i}"
        ids, offsets = encoder.encode(pa.array([text]), 0)
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert offsets.tolist() == [0, len(ids)]
    learned = []
    monkeypatch.setattr(encoder, "_learn", lambda keys, *rest: learned.append(len(keys)))
    for _ in range(2):
        encoder._forget()
        encoder.encode(pa.array(["often seen"]), 0)
    assert learned == [0, 0]


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json")).collect()
    want, sequences, pieces = encodings("word_bpe_49k.json"), {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, f"<u{r.id_bytes}").astype("<u4")
        whole = want[6 if r.doc_id is None else r.doc_id] + [2]
        assert ids.tolist() == whole[r.start:r.start + r.length] and r.doc_tokens == len(whole)
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces[r.doc_id] = pieces.get(r.doc_id, 0) + r.length
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 4096 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    assert sum(pieces.values()) == sum(len(w) + 1 for w in want) + 2 * (len(want[6]) + 1)
    assert packing.pack(empty, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_cutting_plan_is_near_the_lower_bound():
    counts = np.random.default_rng(3).integers(0, 400, 64)
    patterns = packing.plan(counts, 64)
    assert (sum(p * n for p, n in patterns) == counts).all()
    bound = (counts * np.arange(1, 65)).sum() / 64
    assert all((p * np.arange(1, 65)).sum() <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.25 * bound


def test_token_counts_match_a_plain_dynamic_program(docs, empty):
    scores = token_counts.piece_scores(tokenizer_path("piece_bpe_32k.model"))

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[-1][0] - 20.0 * size, best[-1][1] - size)]
            options += [(scores[word[a:end]] + best[a][0], best[a][1] - 1)
                        for a in range(max(0, end - 20), end) if word[a:end] in scores]
            best.append(max(options))
        return -best[-1][1]

    small = docs.where("doc_id not in (13, 14)")
    for r in token_counts.count_tokens(small, tokenizer_path("piece_bpe_32k.model")).collect():
        text = ODD_TEXTS[6 if r.doc_id is None else r.doc_id] or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        assert (r.n_words, r.n_tokens) == (len(words), sum(count("▁" + w) for w in words))
    assert token_counts.count_tokens(empty, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_passages_with_few_edits_are_found(spark, docs, empty):
    item = prose(50, 40)
    near = item[:50] + "#" + item[51:90] + item[92:]
    rows = [(1, f"{prose(5, 500)} {item.upper()} {prose(6, 50)}"), (2, f"{prose(7, 30)} {near}"),
            (3, prose(8, 400)), (4, None), (5, ""), (6, prose(50, 40)[:60])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, "short"), (11, None), (9, item)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(texts, items).collect()}
    assert found == {(1, 9), (2, 9)}
    assert {r.doc_id for r in decontamination.decontaminate(texts, items).collect()} == {3, 4, 5, 6}
    brief = spark.createDataFrame([(1, "What is 17 times 23?"), (2, "ab"), (3, "?!")], "item_id long, text string")
    rows = [(1, "... what IS 17\ttimes 23? 391"), (2, "cab abs"), (3, "AB"), (4, "what is 17 times 2"), (5, "x ab")]
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), brief)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (5, 2)}
    assert decontamination.benchmark_passages(texts, items.limit(0)).count() == 0
    assert decontamination.benchmark_passages(empty, items).count() == 0


@pytest.mark.parametrize("lead", range(21))
def test_passages_cut_off_at_the_end_of_a_text_belong_to_it(lead):
    item = prose(51, 60)
    texts = [prose(52, 40)[:200 + lead] + " " + item[:193], prose(53, 40)]
    search = decontamination._search(decontamination.Fragments([(9, item)]))
    for n in (1, 2):
        rows = pa.record_batch({"doc_id": pa.array([1, 2][:n]), "text": pa.array(texts[:n])})
        found = pa.Table.from_batches(search(iter([rows])))
        assert set(found["doc_id"].to_pylist()) == {1}
        assert max(found["last_char"].to_pylist()) <= len(texts[0])


def test_languages_are_told_apart_and_noise_is_rejected(spark, docs):
    rows = [(i, prose(i, 60, lang), lang) for i in range(120) for lang in ("en", "fr")]
    models = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, prose(900, 30), "en", True), (2, prose(901, 30, "fr"), "fr", True),
             (3, None, "und", False), (4, "12 !!", "und", False), (5, "zqxj kvwz qqzx " * 20, None, False)]
    found = {r.doc_id: r for r in language_id.identify(
        spark.createDataFrame([t[:2] for t in tests], "doc_id long, text string"), models).collect()}
    for i, _, lang, accepted in tests:
        assert lang in (None, found[i].lang_pred) and found[i].accepted == accepted
        assert 0 <= found[i].score <= 1
    assert language_id.keep_identified(docs, models).columns == docs.columns
    none = language_id.train(docs.where("lang = 'no such'"))
    assert {(r.lang_pred, r.score) for r in language_id.identify(docs, none).collect()} == {("und", 0.0)}
    letters = sum(any(map(str.isalpha, t or "")) for t in ODD_TEXTS) + 2
    assert language_id.keep_identified(docs, none).count() == letters


def test_toxic_wording_is_recognised(spark, docs, empty):
    insults = ["grobblewock", "snarfelditch", "mugglethwart"]  # made-up insults

    def text(i, toxic):
        words = prose(i, 80).split(" ")
        return " ".join(w if not toxic or j % 20 else insults[(i + j) % 3] for j, w in enumerate(words))

    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    rows += [(None, "no id", 1), (5000, None, 0), (5001, "odd label", 7), (5002, "no label", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    tests = [(i, text(i, i % 2 == 0)) for i in range(1000, 1060)] + [(1, None), (3, "")]
    found = toxicity.score_texts(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found]) > 0.9
    assert toxicity.score_texts(empty, model).count() == 0
    untrained = toxicity.score_texts(docs, toxicity.train(docs, labelled.limit(0))).collect()
    assert {r.score for r in untrained} == {0.5}


def test_toxic_texts_not_seen_in_training(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("toxic is not null")
    mistakes, toxic = found.agg(F.count_if(F.col("predicted") != F.col("toxic")), F.sum("toxic")).first()
    assert mistakes < 0.6 * toxic  # calling every text harmless would make as many mistakes as there are toxic texts


def test_quality_verdicts(spark, docs, empty):
    rows = [(i, prose(i, 60), "en", "web") for i in range(200)]
    junk = " ".join(w + "$$$" for w in prose(900, 60).split(" "))
    rows += [(900, junk, "en", "web"), (903, junk, "en", "alone"), (904, prose(904, 60), "en", "small"),
             (905, junk, "xx", "rare"),
             (901, prose(901, 12) * 1, "en", "web"), (902, (prose(902, 30) + " ") * 3, "en", "web")]
    found = {r.doc_id: r for r in outliers.quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {900, 901, 902, 903, 905}
    assert not found[900].base_failed and found[901].base_failed and found[902].base_failed
    assert found[902].n_repeat_words == found[902].n_words == 90
    assert outliers.quality_verdicts(docs).where("kept is null").count() == 0
    assert outliers.quality_verdicts(empty).count() == 0


def test_personal_data_spans(spark, docs, empty):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "é mail a.b@c.example.org, ip 10.0.0.1 not 300.1.1.1; card 4111 1111 1111 1111 tel +1 (234) 567-8901"
    rows = [(1, text), (2, None), (3, "1" * 50_000), (4, "a" * 200_000)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1].confirmed] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (234) 567-8901")]
    assert not found[2].confirmed and not found[3].confirmed and not found[4].confirmed
    secret = "0123456789abcdef" * 2
    rows = [(None, f'set token = "{secret}" or Password:{secret} but {secret}'), (None, "write to x@y.example"), (2, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert [[s.kind for s in r.confirmed] for r in personal_data.find_personal_data(texts).collect()] == [
        ["secret", "secret"], ["email"], []]
    assert {r.text for r in personal_data.redact(texts).collect()} == {
        'set token = "[secret]" or Password:[secret] but [secret]', "write to [email]", None}
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0
