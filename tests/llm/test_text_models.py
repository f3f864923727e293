"""Similarity join, passage search, packing, grades, scores and archives on small rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from repolens.llm import decontamination, ngram_join, packing, quality, suffix_model, warc
from repolens.sources.tables import read_table

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ti") for b in ("ra", "so", "ven", "dor", "pi", "")]


def prose(seed: int, length: int = 120) -> list[str]:
    """Invented words, the same for each seed."""
    return random.Random(seed).choices(WORDS, k=length)


def edited(words: list[str], changes: int, seed: int) -> list[str]:
    words, rng = list(words), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return words


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, size int, id string")


def test_similarity_classes_match_all_pairs(spark):
    rows = [(i, " ".join(edited(prose(i % 12), i // 12, i))) for i in range(60)]
    rows += [(60, rows[3][1].upper()), (61, None), (62, ""), (63, "two words"), (64, "two  words")]
    got = {r.doc_id: r for r in ngram_join.similarity_classes(table(spark, rows)).collect()}
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    links = {i: set() for i in sets}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    for i in sets:
        reached, new = {i}, [i]
        while new:
            new = [b for a in new for b in links[a] if b not in reached and not reached.add(b)]
        assert got[i].class_id == min(reached)
    assert ngram_join.similarity_classes(table(spark, rows).limit(0)).count() == 0


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rows = [(i, " ".join([*prose(1, 200), f"own{i}"])) for i in range(50)]
    got = ngram_join.similarity_classes(table(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 49)}


def test_passages_with_edits_are_found_and_others_are_not(spark):
    items = [(i, " ".join(prose(100 + i, 60))) for i in range(10)]
    rng, docs = random.Random(5), []
    for i, text in items:
        letters = list(text)
        for at in rng.sample(range(len(letters)), len(letters) // 25):
            letters[at] = rng.choice(["", "q", letters[at] + "w"])
        docs.append((i, " ".join(prose(i)) + " " + "".join(letters) + " " + " ".join(prose(i + 50))))
    docs += [(20, " ".join(prose(77, 3000))), (21, None), (22, "")]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "short")], "item_id long, text string")
    found = decontamination.find_passages(table(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(10)]
    kept = decontamination.drop_contaminated(table(spark, docs), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [20, 21, 22]
    assert decontamination.find_passages(table(spark, docs), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "start", "stop"), [(233, 0, 180), (394, 60, 340), (240, 160, 240), (400, 320, 400)])
def test_excerpts_of_benchmark_items_are_found(size, start, stop):
    item = " ".join(prose(3, 200))[:size]
    text = f"{' '.join(prose(4))} {item[start:stop]} {' '.join(prose(5))}"
    found = list(decontamination.Passages.of([(1, item), (2, " ".join(prose(6))[:size])]).find(text))
    assert found and {f[0] for f in found} == {1} and sum(f[3] for f in found) == 0


def test_edits_in_overlapping_windows_count_once():
    item = " ".join(prose(3, 200))[:230]
    text = item[:60] + "#######" + item[67:155] + "#######" + item[162:]
    found = list(decontamination.Passages.of([(1, item)]).find(text))
    assert (min(f[1] for f in found), max(f[2] for f in found), sum(f[3] for f in found)) == (0, 230, 14)


def test_short_items_are_found_verbatim_as_whole_words():
    passages = decontamination.Passages.of([(1, "What is two plus thirteen?"), (2, " ".join(prose(9)))])
    assert len("What is two plus thirteen?") == 26
    held = ["what is two\nplus Thirteen?", "So: What is two plus thirteen? Fifteen.", "xWhat is two plus thirteen? what is two plus thirteen?"]
    assert [[f[0] for f in passages.find(t)] for t in held] == [[1]] * 3
    for text in ("What is two plus thirty?", "xwhat is two plus thirteen?", "What is two plus thirteen", "What is plus thirteen?"):
        assert not list(passages.find(text))
    assert passages.find(held[1]).__next__()[1:] == (4, 30, 0)


def plain_edits(passage, text):
    """The fewest edits that turn a passage into any part of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_whole_items_are_found_whenever_their_edits_allow():
    rng = random.Random(11)
    items = [(i, " ".join(prose(200 + i))[:rng.randint(40, 150)]) for i in range(12)]
    passages, seen = decontamination.Passages.of(items), set()
    for n in range(60):
        item, letters = items[n % 12][0], list(items[n % 12][1])
        for at in rng.sample(range(len(letters)), rng.randint(0, len(letters) // 8)):
            letters[at] = rng.choice(["", "#", letters[at] + "#"])
        text = " ".join(prose(n, 8)) + " " + "".join(letters) + " " + " ".join(prose(n + 1, 8))
        within = plain_edits(items[item][1], text) <= int(len(items[item][1]) * decontamination.EDIT_SHARE)
        found = {f[0] for f in passages.find(text)}
        assert found <= {item} and (item in found or not within)
        seen.add(within)
    assert seen == {True, False}


def test_indexes_are_small():
    rows = [(i, " ".join(prose(i, 60))) for i in range(3000)]
    index = decontamination.Passages.of(rows)
    arrays = [x for x in vars(index).values() if isinstance(x, np.ndarray)] + [x for pair in index.covers for x in pair]
    size = sum(x.nbytes for x in arrays) - index.maybe.nbytes
    assert size * decontamination.BLOCK_CHARS / len(index.text) < 200e6


def test_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, " ".join(prose(i, 5 + 11 * i))) for i in range(40)] + [(50, None), (51, "é \n  x"), (52, "y " * 3000)]
    rows += [(53, "a <|endoftext|> b")]
    got = packing.pack_documents(table(spark, rows), path, capacity=256).collect()
    tokens, sequences = Tokenizer.from_file(path), {}
    for i, text in rows:
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        whole = tokens.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(r.ids for r in pieces), packing.ID).tolist() == whole
        assert all(r.length == 256 for r in pieces[1:])
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256


@pytest.mark.parametrize("scale", [1, 1000])
def test_plan_is_near_the_lower_bound(scale):
    counts = np.zeros(2049, np.int64)
    for n in np.random.default_rng(3).lognormal(6, 1, 3000).astype(int):
        counts[min(2048, n + 1)] += scale
    plan = packing.plan_sequences(counts)
    placed = np.zeros(2049, np.int64)
    for times, parts in plan:
        assert sum(n * k for n, k in parts) <= 2048
        for n, k in parts:
            placed[n] += k * times
    assert (placed == counts).all()
    assert sum(t for t, _ in plan) <= 1.01 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_grades_on_held_out_documents(spark):
    def text(i):
        words = prose(i, 60)
        return " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(
            [*words, "vile"] if i % 4 == 1 else words)

    rows = [(i, text(i)) for i in range(600)] + [(900, None)]
    grades = spark.createDataFrame([(i, min(2, i % 4)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id long, grade int")
    got = {r.doc_id: r for r in quality.grade_documents(table(spark, rows), grades, top=2, select=2).collect()}
    right = [got[i].kept == (i % 4 >= 2) for i in range(400, 600)]
    assert sum(right) >= 0.97 * len(right) and 900 in got
    assert quality.grade_documents(table(spark, rows), grades.limit(0), top=2, select=2).count() == len(rows)


def test_scores_are_probabilities_and_prefer_known_words(spark):
    rows = [(i, " ".join(prose(i, 80))) for i in range(60)] + [(100, None), (101, "zzqx 9#~ wwwk")]
    got = {r.doc_id: r for r in suffix_model.score_documents(table(spark, rows)).collect()}
    assert got[100].n_tokens == 1 and all(r.score < 0 and r.base_score < 0 for r in got.values())
    usual = [r.score / r.n_tokens for i, r in got.items() if i < 60 and r.held_out]
    assert min(usual) > got[101].score / got[101].n_tokens
    assert suffix_model.score_documents(table(spark, rows).limit(0)).count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    order = prose(7, 12)
    rows = [(i, " ".join(order * 5)) for i in range(40)]
    ids = [i for i in range(100, 200) if suffix_model.is_held_out(i)][:2]
    rows += [(ids[0], " ".join(order * 3)), (ids[1], " ".join(random.Random(1).sample(order * 3, 36)))]
    got = {r.doc_id: r for r in suffix_model.score_documents(table(spark, rows)).collect()}
    assert got[ids[0]].base_score == pytest.approx(got[ids[1]].base_score)
    assert got[ids[0]].score > got[ids[1]].score + 10


def test_scores_match_a_tree_grown_in_python(spark):
    rows = [(i, " ".join(prose(i % 25, 60))) for i in range(40)] + [(50, None), (51, "\x00 É\t\nB"), (51, ""), (None, "ba")]
    depth = suffix_model.DEPTH
    after = {}
    for i, text in rows:
        line = bytes(depth) + suffix_model.plain_line(text or "")
        for at in range(depth, len(line) if not suffix_model.is_held_out(i) else 0):
            for d in range(depth + 1):
                after.setdefault(line[at - d:at], Counter())[line[at]] += 1

    @cache
    def chance(context, byte):
        n = after.get(context, Counter())
        if not context:
            return (n[byte] + 1) / (n.total() + 256)
        gain = sum(k * math.log(k / n.total() / chance(context[1:], b)) for b, k in n.items())
        if n.total() < suffix_model.LEAST_COUNT or gain < suffix_model.DIVERGENCE * len(n):
            return chance(context[1:], byte)
        return (n[byte] + len(n) * chance(context[1:], byte)) / (n.total() + len(n))

    want = []
    for i, text in rows:
        line = bytes(depth) + suffix_model.plain_line(text or "")
        want.append((i or -1, sum(math.log10(chance(line[at - depth:at], line[at])) for at in range(depth, len(line)))))
    got = sorted((r.doc_id or -1, r.score) for r in suffix_model.score_documents(table(spark, rows)).collect())
    assert [i for i, _ in got] == sorted(i for i, _ in want)
    # Some rows repeat an id, so compare in the order of id and score.
    assert [x for _, x in got] == pytest.approx([x for _, x in sorted(want)], rel=1e-5)


def test_long_texts_in_parts_have_the_keys_of_the_whole(monkeypatch):
    line = suffix_model.plain_line(" ".join(prose(3, 500)) + " " + "x" * 300 + " end")

    def keys():
        parts = [*suffix_model.line_parts(line)]
        found = suffix_model.chunk_keys(np.array([*map(len, parts)]), zstandard.compress(b"".join(parts)))
        return len(parts), [np.concatenate(kind).tolist() for kind in zip(*([k for k, _ in kinds] for _, kinds in found))]

    whole = keys()
    monkeypatch.setattr(suffix_model, "SLICE", 100)
    cut = keys()
    assert whole[0] == 1 and cut[0] > 10 and whole[1] == cut[1]


def test_base_scores_match_plain_counts_and_contexts_help(spark, odd, monkeypatch):
    docs = read_table(spark, odd, "documents").select("doc_id", "text")
    words = {r.doc_id: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None] for r in docs.collect()}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, x in words.items() if i not in held for w in x)
    total = counts.total()
    got = {r.doc_id: r for r in suffix_model.score_documents(docs).collect()}
    for i, x in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in x)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(x), sum(w in counts for w in x), total)
        assert r.base_score == pytest.approx(base)
    monkeypatch.setattr(suffix_model, "LEAST_COUNT", 10**9)
    flat = {r.doc_id: r.score for r in suffix_model.score_documents(docs).collect()}
    assert sum(got[i].score for i in held) > sum(flat[i] for i in held)


def test_archives_round_trip(spark):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "http://a.example/x y", page), (1, None, page), (2, "http://b.example", None), (4, "", ""), (5, "u", "p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        1: (len(page.encode()), "response", None), 3: (len(page.encode()), "revisit", 1),
        2: (0, "response", None), 4: (0, "revisit", 2), 5: (1, "response", None)}
    assert got[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert warc.archive_round_trip(pages.limit(0)).count() == 0
