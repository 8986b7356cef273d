"""Corpus operators against brute-force versions on small rows made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import backoff_lm, near_duplicates, packing
from caseflow.llm.backoff_lm import counts_elsewhere, score_documents, word_windows
from caseflow.llm.language_id import PairwiseMachines, fit_language_model, language_of
from caseflow.llm.license_scan import scan_licenses
from caseflow.llm.mixing import alternating_weights, mix_counts
from caseflow.llm.near_duplicates import near_duplicate_components, shared_shingles
from caseflow.llm.packing import pack_documents
from caseflow.llm.quality import (_SYMBOL_OF, PerplexityModel, fit_perplexity, good_documents, judge_quality,
                                  ngram_counts)
from caseflow.llm.token_counts import count_document_tokens
from caseflow.llm.top_k import scaled_vectors, top_k
from caseflow.llm.web_archive import archive_pages, read_archive

SCHEMA = "doc_id long, text string, lang string, source string, size int"
WORDS = "the of and river stone letter garden window market winter summer engine".split()


@pytest.fixture(scope="module")
def texts():
    """Ordinary, empty, null, repeated, very long and odd texts."""
    rng = random.Random(3)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(12, 90))) for _ in range(40)]
    near = [t + " end" for t in prose[:5]]
    odd = [None, "", "  \n\t", "a", "A", "été \U0001F600", "7 8 9", "x" * 5000,
           "<|endoftext|> a <|endoftext|>", " ".join(rng.choices(WORDS, k=9000)), prose[0], prose[0]]
    return prose + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["b", "a", None]
    # "size" clashes with a name that the mix uses itself.
    rows = [(i, t, "en", sources[i % 3], 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(vocabulary, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_token_counts_are_the_librarys(docs, texts, empty, vocabulary):
    found = {r.doc_id: r for r in count_document_tokens(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(library_ids(vocabulary, text))
        assert found[i].n_bytes == len((text or "").encode())
    assert count_document_tokens(empty, vocabulary).count() == 0


def test_packed_tokens_round_trip(docs, texts, empty, vocabulary):
    rows = pack_documents(docs, vocabulary, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in parts]).tolist()
        assert ids == library_ids(vocabulary, text) + [0]
        assert all(r.length == 256 for r in parts[1:])
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    least = -(-sum(r.length for r in rows) // 256)
    assert len(by_sequence) <= 1.1 * least + 1
    assert pack_documents(empty, vocabulary).count() == 0


def test_packed_pieces_leave_a_few_at_a_time():
    """However many pieces a task packs together, it passes on a few at once."""
    pieces, at = [(i, 0, 0, 1, b"\1\0\0\0") for i in range(5000)], np.arange(5000)
    found = list(packing._piece_batches(pieces, at // 10, at % 10, at % 10 + 1, 8))
    assert max(batch.num_rows for batch in found) <= packing.ROWS_AT_ONCE
    rows = pa.Table.from_batches(found).to_pydict()
    assert rows["doc_id"] == at.tolist() and rows["bin"] == (at // 10).tolist() and rows["offset"] == (at % 10).tolist()
    assert rows["underfull"] == [i % 10 + 1 if i % 10 < 8 else None for i in range(5000)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicate_components(empty).count() == 0


def test_documents_around_a_common_passage(spark):
    # Made-up words.  Two passages stand in most documents, with ends of any length.
    rng = random.Random(12)
    passages = [[f"p{k}w{i}" for i in range(60)] for k in (0, 1)]
    passages.append(passages[0][:52] + [f"q{i}" for i in range(8)])
    texts = []
    for i in range(360):
        tail = [f"t{rng.randint(0, 4)}x{j}" if i % 3 else f"d{i}x{j}" for j in range(rng.randint(0, 24))]
        texts.append(" ".join(passages[i % 7 % 3] + tail))
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicate_components(frame).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) > 20


def test_documents_are_hashed_and_compared_a_few_at_a_time():
    """However many rows a task gets at once, it holds the results of a few."""
    sets = [np.arange(i % 7, 20, dtype=np.uint64).tobytes() for i in range(1000)]
    rows = pa.RecordBatch.from_pydict({"a": list(range(1000)), "b": list(range(1000, 2000)), "held_a": sets, "held_b": [sets[0]] * 1000})
    found = list(near_duplicates._compared(iter([rows])))
    assert max(batch.num_rows for batch in found) <= near_duplicates.ROWS_AT_ONCE
    assert pa.Table.from_batches(found).to_pydict() == {
        "a": list(range(1000)), "b": list(range(1000, 2000)), "linked": [i % 7 <= 5 for i in range(1000)]}


def test_close_documents_meet_in_blocks(spark, monkeypatch):
    """Only similar documents of different components are candidates, however many are nearly so."""
    # Made-up words: versions of one text, most of them just too different to be linked.
    rng, texts = random.Random(5), []
    for i in range(240):
        words = [f"w{j}" for j in range(100)]
        for j in rng.sample(range(100), rng.randint(0, 5)):
            words[j] = f"v{i}x{j}"
        texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    component = [0 if i < 100 else i - i % 3 for i in range(len(texts))]
    held = Counter(s for shingles in sets for s in shingles)
    token = {s: i for i, s in enumerate(sorted(held))}
    members = spark.createDataFrame(
        [(token[s], held[s], i, component[i], len(sets[i])) for i in range(len(texts)) for s in sets[i] if held[s] > 16],
        "token long, holders long, doc_id long, component long, n long")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(a, b) for a, b in combinations(range(len(texts)), 2) if component[a] != component[b]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for cost in (near_duplicates.BLOCK_COST, 1 << 13):
        monkeypatch.setattr(near_duplicates, "BLOCK_COST", cost)
        assert sorted(map(tuple, near_duplicates._common_pairs(members, docs).collect())) == want


def test_shared_shingles_are_found_across_and_within_packs(spark):
    """One shingle is in every document, some in two far apart, the others in one."""
    prefixes = {i: [-7, 1000 * i, 5 - i % 900] for i in range(-3, 1800)}
    nodes = spark.createDataFrame([(i, 40 + i % 3, p) for i, p in prefixes.items()], "doc_id long, n long, prefix array<long>")
    holders = Counter(token for prefix in prefixes.values() for token in prefix)
    want = [(token, i, 40 + i % 3, place) for i, prefix in prefixes.items() for place, token in enumerate(prefix)
            if holders[token] > 1]
    for parts in (1, 5):
        assert sorted(map(tuple, shared_shingles(nodes.repartition(parts)).collect())) == sorted(want)
    assert shared_shingles(nodes.limit(0)).count() == 0


def test_very_long_near_duplicates_are_linked(spark):
    long = " ".join(f"w{i}" for i in range(80_000))
    rows = [(1, long), (2, long + " end"), (3, " ".join(f"v{i}" for i in range(80_000)))]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}


def test_mix_meets_its_targets(docs, texts, empty):
    rows = mix_counts(docs, alternating_weights(docs)).collect()
    assert sorted(rows) == sorted(mix_counts(docs, alternating_weights(docs)).collect())
    sizes = Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.copies <= 2
        sizes[r.source] += r.size
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * sizes[source] + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(30, 0.6 * max(r.size for r in own))
    assert mix_counts(empty, alternating_weights(empty)).count() == 0


def test_licenses(spark, empty):
    rows = spark.createDataFrame([
        (1, "Under the MIT License. Under  the MIT-License"), (2, "CC BY-NC 4.0"), (3, None), (4, ""),
        (5, "This work is licensed under the GNU General Public License, version 3."),
        (6, "a mit license of the stone")], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(rows).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (8, 2, 0, 4)
    assert (found[2].n_base, found[2].base_labels, found[2].score) == (1, "cc-by-nc", 1.0)
    assert (found[3].n_words, found[4].labels, found[6].labels) == (0, "", "")
    assert (found[5].base_labels, found[5].labels) == ("", "gpl-3")
    assert scan_licenses(empty).count() == 0


def test_licenses_in_wrapped_notices(spark):
    rows = spark.createDataFrame([
        (1, "# Redistribution and use in source and binary forms, with or without\n"
            "# modification, are permitted provided that the following conditions are met:"),
        (2, "This Source Code Form is subject to the terms of the Mozilla Public\r\n"
            "License, v. 2.0. If a copy of the MPL was not distributed with this\r\nfile, You can obtain one."),
        (3, "Redistribution and use in source and binary forms, with or without\n#\n"
            "modification, are permitted")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(rows).collect()} == {1: "bsd", 2: "mpl-2", 3: ""}


def test_all_licenses_of_a_sentence(spark):
    gpl = "This work is licensed under the GNU General Public License version"
    rows = spark.createDataFrame([
        (1, f"{gpl} 3, images are licensed under CC BY SA 4.0"), (2, f"{gpl} 2, images are licensed under CC BY SA 4.0"),
        (3, f"{gpl} 2 or version 3"), (4, f"{gpl} 3"), (5, "licensed under CC BY 4.0"), (6, "licensed under CC BY SA 4.0")],
        "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(rows).collect()} == {
        1: "cc-by-sa,gpl-3", 2: "cc-by-sa,gpl-2", 3: "gpl-2,gpl-3", 4: "gpl-3", 5: "cc-by", 6: "cc-by-sa"}


def test_licenses_need_the_words_that_tell_them_apart(spark):
    texts = {"The code is released under the Apache License.": "", "released under the license of a studio": "",
             "Licensed under CC BY ND 4.0": "cc-by-nd", "licensed under CC BY 4.0": "cc-by",
             "This work is licensed under the GNU Lesser General Public License version 3": "lgpl-3",
             "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
             "License as published by\nthe Free Software Foundation, either version 2 of the License, or any later version": "gpl-2"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_rows_with_the_querys_id_are_no_candidates(spark):
    rows = [(50, [9.0, float(i)]) for i in range(6)] + [(i, [1.0, float(i % 7)]) for i in range(1, 40)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k(frame, frame["vec_id"] == 50, 5).collect()
    assert [r.rank for r in found] == [1, 2, 3, 4, 5] and all(r.vec_id != 50 for r in found)
    assert top_k(frame.limit(0), frame["vec_id"] == 50).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score)
             for r in top_k(scaled_vectors(frame), frame["vec_id"] % 50 == 0, 5).collect()}
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 300, 50):
        best = sorted(((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q))[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(found) == 30


def test_archive_round_trip_and_pushed_filter(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "same"), (1, None, "same"), (2, "v", None), (4, "w", "é\r\n\r\nWARC/1.1")],
                                  "page_id long, url string, html string").repartition(3)
    archive_pages(pages, str(tmp_path / "archive"))
    records = {r.record_id: r for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert records["<urn:page:3>"].record_type == "revisit"
    assert records["<urn:page:3>"].refers_to == "<urn:page:1>"
    assert records["<urn:page:4>"].payload.decode() == "é\r\n\r\nWARC/1.1"
    assert records["<urn:page:2>"].payload_bytes == 0
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.date) for r in records.values())
    few = read_archive(spark, str(tmp_path / "archive"), "record_id string, record_type string")
    assert [r.record_id for r in few.filter("record_type = 'revisit'").collect()] == ["<urn:page:3>"]


def test_archive_of_odd_addresses_and_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/\r\n\r\nWARC/1.1", "x")], "page_id long, url string, html string")
    archive_pages(pages, str(tmp_path / "archive"))
    found = read_archive(spark, str(tmp_path / "archive")).first()
    assert (found.target_uri, bytes(found.payload)) == ("http://a.example/%0D%0A%0D%0AWARC/1.1", b"x")
    archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_perplexity_matches_its_definition(spark, docs):
    taught = ["the stone", "The river. the end", "a stone, a stone"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(taught)], "doc_id long, text string")
    model = PerplexityModel.from_counts(*ngram_counts(frame))
    symbols = [bytes(3) + t.encode().translate(_SYMBOL_OF) for t in taught]
    counts = {4: Counter(s[i:i + 4] for s in symbols for i in range(len(s) - 3))}
    for n in (3, 2, 1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])

    def discount(n, c):
        have = [max(1, sum(v == i for v in counts[n].values())) for i in (1, 2, 3, 4)]
        i = min(c, 3)
        return min(max(i - (i + 1) * have[0] / (have[0] + 2 * have[1]) * have[i] / have[i - 1], 0.1), i - 0.1)

    def chance(gram):
        if not gram:
            return 1 / 64
        own = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not own:
            return chance(gram[1:])
        c, total = own.get(gram, 0), sum(own.values())
        left = sum(discount(len(gram), v) for v in own.values()) / total
        return (c - discount(len(gram), c) if c else 0) / total + left * chance(gram[1:])

    for text in ("the stone", "a River end", "zz 12"):
        s = bytes(3) + text.encode().translate(_SYMBOL_OF)
        expected = -np.mean([np.log(chance(s[i:i + 4])) for i in range(len(text))])
        assert model.log_perplexity(text.encode()) == pytest.approx(expected)


def test_quality_rules(spark, docs, texts, empty):
    model = fit_perplexity(docs.filter("doc_id < 40"))
    found = {r.doc_id: r for r in judge_quality(docs, model).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert not (found[i].base_failed and found[i].kept)
    assert sum(found[i].kept for i in range(40)) >= 38
    assert fit_perplexity(empty) is None


def test_all_good_documents_are_counted(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'some words' as text", "'en' as lang")
    labels = spark.range(4000).selectExpr("id as doc_id", "int(id % 4 > 0) as quality")
    assert good_documents(docs, labels).count() == 3000


def test_languages_of_new_texts(spark, empty):
    made_up = {"en": "the stone and the river with", "de": "der stein und die nacht mit",
               "fr": "la pierre et les eaux avec", "es": "el puente y las noches con"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(made_up[lang].split(), k=20)), lang)
            for i, lang in enumerate(list(made_up) * 25)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(labelled.filter("doc_id < 80"))
    predicted = labelled.select("doc_id", "lang", language_of("text", model)["lang_pred"].alias("p"))
    assert predicted.filter("doc_id >= 80 and lang = p").count() >= 19
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    assert fit_language_model(empty) is None


def test_every_labelled_language_is_taught(spark, monkeypatch):
    taught = set()

    def note_classes(rows, label):
        taught.update(r[0] for r in rows.select(label).distinct().collect())
        return PairwiseMachines((), (), np.array([]), np.array([]))

    # Thousands of machines would take long to train; which languages reach them is enough.
    monkeypatch.setattr(PairwiseMachines, "fit", note_classes)
    # Made-up language codes.
    rows = [(i, "some words", f"x{i % 130}") for i in range(260)]
    fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert taught == {f"x{i}" for i in range(130)}


def test_backoff_scores(spark, empty):
    frame = spark.createDataFrame([(1, "a b a"), (2, "a b"), (3, None), (4, "zz")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_documents(frame).collect()}
    # Of 6 words, a stands 3 times, b twice and zz once; 4 texts start.
    # No other text has b before a, and one of them has one a.
    expected = np.log([1 / 4, 1 / 3, 0.4 * 1 / 6]).mean()
    assert found[1].score == pytest.approx(expected)
    assert found[4].score == pytest.approx(np.log(0.4 * 1 / 6))
    assert (found[3].n_words, found[3].score) == (0, None)
    assert score_documents(empty).count() == 0


def test_repeating_a_word_does_not_make_a_text_predictable(spark):
    rows = [(1, "spam " * 500), (2, "the stone is old and the river is wide"), (3, "the river is old and the stone is wide")]
    found = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] < found[2]


def test_backoff_scores_match_counting_every_pair(docs, texts, monkeypatch):
    # Windows of few documents, so that most counts come from other windows.
    monkeypatch.setattr(backoff_lm, "WINDOW_WORDS", 300)
    words = [["<s>", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))] for t in texts]
    single = Counter(w for text in words for w in text)
    pairs = Counter(p for text in words for p in zip(text, text[1:]))
    total = sum(single.values()) - len(texts)
    found = {r.doc_id: r for r in score_documents(docs).collect()}
    for i, text in enumerate(words):
        own, own_pairs = Counter(text), Counter(zip(text, text[1:]))
        scores = [np.log((pairs[a, b] - own_pairs[a, b]) / single[a] if pairs[a, b] > own_pairs[a, b]
                         else 0.4 * max(single[b] - own[b], 1) / total) for a, b in zip(text, text[1:])]
        assert found[i].n_words == len(scores)
        assert found[i].score == (pytest.approx(np.mean(scores)) if scores else None)


def test_word_pairs_travel_once_for_many_documents(spark):
    rows = [(i, " ".join(WORDS[i % 5:])) for i in range(400)]
    windows = word_windows(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    sent = counts_elsewhere(windows).collect()
    # 12 words, START and 11 pairs of neighbours, and the first words of five texts after START.
    assert sum(len(backoff_lm._unpack(r.counts)) for r in sent) == 12 + 1 + 11 + 5


def test_backoff_scores_tell_rare_words_apart(spark):
    # Random strings made up for the test: no two of these texts share a word.
    rows = [(i, " ".join(f"x{i}y{k}" for k in range(20))) for i in range(30)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 30
    assert all(r.score == pytest.approx(np.log(0.4 / 600)) for r in found)
