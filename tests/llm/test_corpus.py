"""Corpus operators on small made-up rows: brute force, round trips and odd input."""

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from roadcast.llm import (chat_format, exact_dedup, html_extract, license_scan, mixing, ngram_join, packing, quality,
                          sanitise, shingles, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size string, digest string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), None, "x", "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    words = lambda n: " ".join(r.choice("ab cd ef gh ij kl mn op qr st".split()) + str(r.randint(0, 30)) for _ in range(n))
    base = [words(r.randint(5, 120)) for _ in range(25)]
    edited = []
    for text in base:
        for _ in range(r.randint(0, 4)):
            w = text.split()
            w[r.randrange(len(w))] = "changed"
            edited.append(" ".join(w))
    return base + edited + [base[0].upper(), "", None, " \n", "two words", "Two WORDS", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _docs(spark, [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]).cache()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [set(shingles.shingle_set(t).tolist()) for t in texts]
    similar = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in range(len(sets)) if similar(sets[i], sets[j]))])
                 for i in range(len(sets))]
    links = [sum(bool(similar(a, b)) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    found = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), links[i], group[i]) for i in range(len(sets))}


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(ngram_join, "GROUP_SETS", 2)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect())) == whole


def test_sets_of_one_size_are_spread_over_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SETS", 20)
    sets = spark.createDataFrame([(i, 0, 50, 1) for i in range(200)], "node long, component long, n_shingles long, copies long")
    tasks = {}
    for r in ngram_join._in_blocks(sets).collect():
        for other in r.others:
            tasks.setdefault((min(r.block, other), max(r.block, other)), []).append((r.doc_id, r.block))
    assert max(map(len, tasks.values())) <= 80
    met = [(a, b) for (low, high), rows in tasks.items() for a, x in rows for b, y in rows
           if a < b and {x, y} == {low, high}]
    assert len(met) == len(set(met)) == 200 * 199 // 2


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    same = {}
    for i, t in enumerate(texts):
        same.setdefault((t or "").lower(), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in same.values() for i in g}
    for support in (0.002, 0.5):
        rows = exact_dedup.exact_duplicates(docs, support).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected


def test_only_a_to_z_are_folded(spark):
    rows = exact_dedup.exact_duplicates(_docs(spark, [(1, "É a", "s"), (2, "é a", "s"), (3, "é A", "s")])).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {1: 1, 2: 3, 3: 3}


def test_mix_meets_its_targets_and_restores_whole_texts(docs, texts):
    plan = mixing.training_plan(docs).collect()
    by_source = {}
    for r in plan:
        by_source.setdefault(r.source, []).append(r)
        assert r.taken <= 3 * r.size
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
    source = {r.doc_id: r.source for r in plan}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = dict.fromkeys(by_source, 0)
    for r in mixed.collect():
        assert r.text == texts[r.doc_id] and r.n_chars == len(r.text)
        words[source[r.doc_id]] += len(r.text.split())
    for name, rows in by_source.items():  # the last document is whole or left out, whichever is nearer
        assert words[name] and abs(words[name] - rows[0].target) <= max(r.size for r in rows) / 2 + 1


def test_packing_reads_documents_in_training_order(spark, scratch, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    monkeypatch.setattr(corpus_pipeline, "packed_sequences", lambda docs, vocabulary: docs)
    r = random.Random(2)
    rows = [(i, "".join(r.choice("abcdefgh") for _ in range(10 + i * i)), "s") for i in range(60)]
    path = os.path.join(scratch, "mixed")
    _docs(spark, rows).repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(path), scratch)
    assert [row.doc_id for row in packed.collect()] == list(range(60))


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces, sequences = {}, {}
    for r in packing.packed_sequences(docs, path).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    encode = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = encode.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert b"".join(b for _, b in sorted(pieces[i])) == b"".join(n.to_bytes(4, "little") for n in ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.LENGTH and end & (end - 1) == 0


@pytest.mark.parametrize("sizes", [
    [random.Random(1).randint(1, 900) for _ in range(400)], [700] * 50, [1] * 3000, [1024, 1023, 1, 5000], [3], []])
def test_packing_keeps_most_documents_whole(sizes):
    documents = ((i, np.arange(size, dtype="<u4")) for i, size in enumerate(sizes))
    places = {}
    for number, pieces in enumerate(packing._sequences(documents, 1024)):
        length = sum(len(ids) for _, _, ids, _ in pieces)
        assert length <= 1024 and length & (length - 1) == 0
        for doc_id, start, ids, total in pieces:
            assert total == sizes[doc_id] and ids[0] == start
            places.setdefault(doc_id, []).append((number, len(ids)))
    assert [sum(length for _, length in places[i]) for i in range(len(sizes))] == sizes
    fitting = [len(places[i]) for i, size in enumerate(sizes) if size <= 1024]
    assert sum(fitting) <= 2 * len(fitting)


def test_packing_puts_documents_of_a_class_together():
    sizes = [400, 300, 250] * 300  # at most a half, a third and a quarter of a sequence
    documents = ((i, np.arange(size, dtype="<u4")) for i, size in enumerate(sizes))
    for pieces in [*packing._sequences(documents, 1024)][:100]:
        first = 1024 // len(pieces[0][2])
        assert [1024 // len(ids) for _, _, ids, _ in pieces[:first]] == [first] * first


def test_quality_rejects_symbols_and_keeps_prose(spark):
    r = random.Random(5)
    prose = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8))) for _ in range(80))
    rows = [(i, prose(), "s") for i in range(40)] + [(100, prose().replace(" ", "## $$ "), "s"), (101, "a b " * 60, "s"),
                                                      (102, None, "s"), (103, "", None)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(_docs(spark, rows)).collect()}
    assert kept == {i: i < 100 for i, _, _ in rows}


def test_archives_round_trip_and_salvage(spark, scratch):
    long = "<p>é</p>" * 300
    pages = spark.createDataFrame([(1, "http://a/", long), (2, None, long), (3, "http://c/ d", None), (4, "u", "x")],
                                  "page_id long, url string, html string").coalesce(1)
    paths = warc.write_archives(pages, os.path.join(scratch, "archive"))
    rows = {r.record_id[9:]: r for r in warc.read_archives(paths).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "response"}
    assert rows["1"].refers_to == "urn:page:2" and rows["1"].payload_bytes == len(long.encode())
    with open(paths.first().path, "rb") as file:
        data = file.read()
    ordered = sorted(rows.values(), key=lambda r: r.offset)
    hit = ordered[1].offset + 30  # damage the second member on purpose
    found = list(warc.salvage(pa.BufferReader(data[:hit] + b"\0\0\0\0" + data[hit + 4:]), len(data)))
    assert [r["record_id"] for r in found if "problem" not in r] == [r.record_id for r in ordered if r != ordered[1]]
    assert [(r["offset"], r["bytes"]) for r in found if "problem" in r] == [(ordered[1].offset, ordered[1].bytes)]


def _archive(count):
    """Records of made-up pages, one string of bytes each."""
    r = random.Random(5)
    rows = [{"page_id": i, "url": f"http://p/{i}", "html": "".join(r.choice("abcdefgh ") for _ in range(30_000)),
             "refers_to": None} for i in range(count)]
    return [warc._record(row | {"payload_digest": hashlib.sha1(row["html"].encode()).hexdigest()}, "1970-01-01T00:00:00Z")
            for row in rows]


def _salvaged(data):
    rows = list(warc.salvage(pa.BufferReader(data), len(data)))
    return [int(r["record_id"][9:]) for r in rows if "problem" not in r], [r for r in rows if "problem" in r]


def test_records_around_damage_in_one_compressed_member():
    records = _archive(5)
    damaged = records[2][:9000] + b"#made up damage#" + records[2][9016:]
    whole = b"".join([*records[:2], damaged, *records[3:]])
    ids, gaps = _salvaged(gzip.compress(whole))
    assert ids == [0, 1, 3, 4]
    assert [(g["offset"], g["inside"], g["bytes"]) for g in gaps] == [(0, len(records[0]) * 2, len(damaged))]
    assert _salvaged(whole)[0] == [0, 1, 3, 4]
    ids, gaps = _salvaged(gzip.compress(b"".join(records))[:-12])  # cut off inside the last record
    assert ids == [0, 1, 2, 3] and len(gaps) == 1
    packed = gzip.compress(b"".join(records))
    middle = len(packed) // 2
    ids, gaps = _salvaged(packed[:middle] + b"\xff" * 40 + packed[middle + 40:] + gzip.compress(records[0]))  # damaged on purpose
    assert ids[:2] == [0, 1] and ids[-1] == 0 and 2 not in ids and gaps
    assert _salvaged(packed[:-8] + gzip.compress(records[0]))[0] == [0, 1, 2, 3, 4, 0]


def test_wrong_lengths_and_empty_archives():
    records = _archive(3)
    size = re.search(rb"Content-Length: (\d+)", records[1])[1]
    for wrong in (b"7", b"9" * 12, b"9" * 30, b"x"):  # lengths made up to be wrong
        whole = records[0] + records[1].replace(size, wrong, 1) + records[2]
        assert _salvaged(whole)[0] == _salvaged(gzip.compress(whole))[0] == [0, 2]
    assert _salvaged(b"") == ([], [])
    assert _salvaged(gzip.compress(b""))[1][0]["problem"] == "empty member"


def test_main_text_model_on_held_out_pages():
    model, right, total = html_extract.default_model(), 0, 0
    for page in html_extract.labelled_pages(100, seed=99):
        blocks = [b for b in html_extract.page_blocks(page) if b[0] != html_extract.MAIN]
        labels = model.decode([html_extract.block_features(t.replace(html_extract.MAIN, ""), a, n) for t, a, n in blocks])
        right += sum((html_extract.MAIN in b[0]) == bool(label) for b, label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.97


def test_omitted_end_tags_are_implied():
    class Tags(html_extract.Blocks):
        """Notes the open elements of each block."""

        def end_block(self):
            tags, before = ["<" + tag for tag, *_ in self.open if tag not in html_extract.INLINE], len(self.found)
            super().end_block()
            noted.extend((text, tags) for text, *_ in self.found[before:])

    def blocks(html):
        noted.clear()
        parser = Tags()
        parser.feed(html)
        parser.close()
        parser.end_block()
        return list(noted)

    noted = []
    form = "<form><select>" + "<option>x" * 70 + "</select></form><p>text"
    assert blocks(form)[-1] == ("text", ["<p"])
    assert blocks("<html><head><title>t</title><body><p>text") == [("text", ["<html", "<body", "<p"])]
    assert blocks("<head><meta charset=x><p>text") == [("text", ["<p"])]
    assert blocks("<ul><li>a<ul><li>b</ul><li>c</ul>d") == [
        ("a", ["<ul", "<li"]), ("b", ["<ul", "<li", "<ul", "<li"]), ("c", ["<ul", "<li"]), ("d", [])]
    assert blocks("<table><tr><td>a<td>b<tr><th>c</table><dl><dt>d<dd>e") == [
        ("a", ["<table", "<tr", "<td"]), ("b", ["<table", "<tr", "<td"]), ("c", ["<table", "<tr", "<th"]),
        ("d", ["<dl", "<dt"]), ("e", ["<dl", "<dd"])]


def test_log_folds_into_messages_and_escapes_control_strings(spark):
    # Made-up chat turns.
    events = spark.createDataFrame([
        (1, 1, 1, "message", "user", r"a </s> <\/s> [INST]"), (1, 2, 2, "delta", "assistant", "no"),
        (1, 2, 3, "regenerate", "assistant", None), (1, 2, 5, "delta", "assistant", "s>"), (1, 2, 4, "delta", "assistant", "</"),
        (1, 1, 6, "edit", "user", r"b <|turn|> <\/s>"), (2, 1, 1, "message", None, None)],
        "conv_id long, turn long, seq long, kind string, role string, text string")
    rendered = chat_format.render(chat_format.final_messages(events))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rendered.select(
        "conv_id", chat_format.parsed(rendered["formatted"]).alias("turns")).collect()}
    assert turns == {1: [("user", r"b <|turn|> <\/s>"), ("assistant", "</s>")], 2: [("", "")]}
    assert {r.conv_id: r.loss_chars for r in chat_format.read_back(rendered).collect()} == {1: 4, 2: 0}


def test_identifiers_and_a_word_that_reveals_one(spark):
    # Made-up personal data.
    found = sanitise.identifiers("x@y.org 1.2.3.400 10.0.0.1, 4111 1111 1111 1111, +44 20 7946 0958")
    assert [f[0] for f in found] == ["email", "ip", "card", "phone"]
    rows = [(i, f"entry{i} Zanzibert wrote from z@y.org note{i}", "s") for i in range(5)] + [
        (i, f"entry{i} plain text about note{i}", "s") for i in range(5, 60)] + [(60, None, "s"), (61, "", "s")]
    text = {r.doc_id: r.text for r in sanitise.sanitised(_docs(spark, rows)).collect()}
    assert "Zanzibert" not in text[0] and "[EMAIL]" in text[0] and text[7] == rows[7][1] and text[60] is None


def test_revealing_words_are_masked_wherever_they_occur(spark):
    # Made-up personal data; ids repeat and are missing on purpose.
    far = " filler" * 40
    rows = [(i, f"entry{i} Zanzibert wrote from z@y.org note{i}{far} Zanzibert", "s") for i in range(20)] + [
        (i, f"plain text about note{i}", "s") for i in range(20, 400)] + [
        (400, "Later zanzibert left", "s"), (None, "Zanzibert again", "s"), (None, "mail a@b.org", "s"), (7, "mail c@d.org", "s")]
    found = sanitise.sanitised(_docs(spark, rows)).collect()
    assert len(found) == len(rows) and not any("zanzibert" in r.text.lower() for r in found)
    assert sorted(r.text for r in found if r.doc_id is None) == ["[NAME] again", "mail [EMAIL]"]
    assert "mail [EMAIL]" in [r.text for r in found if r.doc_id == 7]


@pytest.mark.parametrize("others", [100, 20_000])
def test_words_with_a_life_of_their_own_stay_at_any_corpus_size(spark, others):
    # Made-up personal data.
    rows = [(i, f"entry{i} brown wrote{i} to z@y.org on{i}", "s") for i in range(3)] + [
        (3, "the brown bear sleeps", "s"), (4, "a brown bear eats", "s")] + [
        (i, f"entry{i} Quillon{i} and Zanzibert at u{i}@far.org now{i}", "s") for i in range(5, 15)] + [
        (i, "copied line of Copyman at c@copy.org", "s") for i in range(15, 60)] + [
        (i, f"plain text {i}", "s") for i in range(60, 60 + others)]
    text = {r.doc_id: r.text for r in sanitise.sanitised(_docs(spark, rows)).where("doc_id < 60").collect()}
    assert text[3] == rows[3][1] and "brown" in text[0] and "[EMAIL]" in text[0]
    assert not any("Zanzibert" in text[i] for i in range(5, 15))  # the addresses differ, but all are of one host
    assert all(f"Quillon{i}" in text[i] for i in range(5, 15)) and "Copyman" in text[20]


def test_addresses_equal_plain_patterns_and_long_runs_are_quick():
    r = random.Random(11)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(20000):
        text = "".join(r.choice("a1..@@-_ 2") for _ in range(r.randint(1, 25)))
        found = [f[:3] for f in sanitise.identifiers(text)]
        for kind, pattern in patterns.items():
            plain = [(kind, m.start(), m.end()) for m in re.finditer(pattern, text)
                     if kind == "email" or all(int(part) <= 255 for part in m[0].split("."))]
            assert [f for f in found if f[0] == kind] == plain, text
    assert [f[0] for f in sanitise.identifiers("a" * 10**6 + " " + "1" * 10**6 + " x@y.org")] == ["email"]


def test_licence_lines_are_found_and_others_left(spark):
    rows = [(1, "Some words here.\nReleased under the MIT License.", "s"), (2, "The license of the driver.", "s"),
            (3, None, "s"), (4, "Licensed under the Apache License, Version 2.0.", "s")]
    found = license_scan.license_paragraphs(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1, 1, "mit"), (4, 0, "apache-2.0")]


def test_wrapped_notices_are_found(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    isc = """ * Permission to use, copy, modify, and/or distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies."""
    rows = [(1, "Title\n\n" + bsd, "s"), (2, "#!/bin/sh\n#\n" + gpl + "\n#\n# More", "s"), (3, "/*\n" + isc + "\n */\nint x;", "s"),
            (6, "\n".join(f"value{i} = compute(other{i})" for i in range(60)) + "\n" + bsd, "s"),
            (4, "One line\nReleased under the MIT License.\nand another", "s"), (5, "Plain words\nover two lines", "s")]
    found = license_scan.license_paragraphs(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1, 2, "bsd"), (2, 2, "gpl"), (3, 1, "isc"), (4, 1, "mit"), (6, 0, "bsd")]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    for result in (ngram_join.near_duplicates(none), exact_dedup.exact_duplicates(none), quality.quality_verdicts(none),
                   mixing.mixed_documents(none), packing.packed_sequences(none, path), sanitise.personal_spans(none),
                   license_scan.license_paragraphs(none)):
        assert result.count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = _docs(spark, [(None, text, "s"), (1, text, "s"), (1, text, "s"), (2, text + " more", None)])
    near = {(r.doc_id, r.component_id) for r in ngram_join.near_duplicates(rows).collect()}
    assert near == {(None, None), (1, 1), (2, 1)}
    for result in (exact_dedup.exact_duplicates(rows), quality.quality_verdicts(rows), mixing.training_plan(rows)):
        assert result.count() == 4
