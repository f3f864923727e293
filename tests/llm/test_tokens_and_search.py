"""Token counts, token alignment and ranked search against plain Python on small documents with odd rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from repolens.llm import ranked_search, token_alignment
from repolens.llm.frames import stored
from repolens.llm.token_counts import count_tokens
from repolens.sources.tables import read_table

# Made up for the test: special strings, white space, rare characters and long texts.
TEXTS = ["", None, "plain words here", "a <|endoftext|> b <s> c</s>", "  two\n\n spaces \t ", "naïve café 日本語 🎉 ▁x", "é" * 700,
         "word " * 4000, "x" * 9000, "plain words here", "\x00\x01", "It's 12345 o'clock, isn't it?\r\n", " ", "The the THE theatre"]
SCHEMA = "doc_id long, text string, term string, row string, links string, shard string"


def docs_of(spark, texts):
    ids = [None if i == 9 else 3 if i == 4 else i for i in range(len(texts))]
    return spark.createDataFrame([(i, t, "t", "r", "l", "s") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer(name))
        count = lambda t: len(model.encode(t))
    else:
        model = Tokenizer.from_file(tokenizer(name))
        count = lambda t: len(model.encode(t, add_special_tokens=False).ids)
    got = count_tokens(docs_of(spark, TEXTS), tokenizer(name), limit=1000, batch_chars=500).collect()
    want = [(len((t or "").encode()), count(t or "")) for t in TEXTS]
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in got) == sorted((b, n, n > 1000) for b, n in want)
    assert count_tokens(docs_of(spark, TEXTS).limit(0), tokenizer(name)).count() == 0


def plain_alignment(text, a, b):
    """Groups and links by walking both token lists byte by byte."""
    spaced = f" {text}".encode() if text else b""
    ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
    letters = {v: k for k, v in token_letters().items()}
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    ids_b = b.encode(text or "")
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
               for p in map(b.id_to_piece, ids_b)]
    if b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced or not text:
        return []
    groups, i, j = [], 0, 0
    while i < len(ids_a):
        i0, j0 = i, j
        end_a, end_b = len(a_bytes[i]), len(b_bytes[j])
        i, j = i + 1, j + 1
        while end_a != end_b:
            if end_a < end_b:
                end_a, i = end_a + len(a_bytes[i]), i + 1
            else:
                end_b, j = end_b + len(b_bytes[j]), j + 1
        groups.append((ids_a[i0:i], ids_b[j0:j]))
    return groups


def token_letters():
    """How byte-level files spell bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def test_alignment_matches_a_walk_over_the_bytes(spark):
    a, b = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(
        model_file=tokenizer("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    docs = docs_of(spark, TEXTS)
    aligned = stored(token_alignment.align_tokens(
        docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), batch_chars=300)
        .selectExpr("*", "monotonically_increasing_id() AS row"), "test-aligned")
    got = token_alignment.grade_links(aligned, token_alignment.link_counts(aligned), "row").orderBy("row").collect()
    want = [plain_alignment(t, a, b) for t in TEXTS]
    counts = Counter((x[-1], y[-1]) for groups in want for x, y in groups)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    assert len(got) == len(TEXTS)
    for row, groups in zip(got, want, strict=True):
        ids = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        ends = [(x[-1], y[-1]) for x, y in groups]
        assert row.groups == ids
        assert (row.n_a, row.n_b, row.n_groups) == (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(ends), sum(counts[e] == most[e[1]] for e in ends), sum(counts[e] for e in ends))
    assert sum(not groups for groups in want) == 3


def test_sparse_product_is_the_matrix_product():
    import numpy as np
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 3, (7, 9)) * (rng.random((7, 9)) < 0.4), rng.integers(0, 3, (9, 5))

    def sparse(m):
        starts = np.concatenate([[0], np.cumsum((m > 0).sum(axis=1))])
        return token_alignment.Rows(starts, np.nonzero(m)[1], m[m > 0])

    got, dense = token_alignment.product(sparse(a), sparse(b), 5), np.zeros((7, 5), int)
    for i in range(7):
        dense[i, got.columns[got.starts[i]:got.starts[i + 1]]] = got.values[got.starts[i]:got.starts[i + 1]]
    assert (dense == a @ b).all()


def plain_ranking(docs, items, k=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 10 + (90 * c.total() * n_docs) // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                    for t in set(terms(text)) if c[t])
            scores += [(-s, i)] if s > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def ranking(docs, items, shard_terms):
    index = stored(ranked_search.index_documents(docs, shard_terms=shard_terms), "test-index")
    return sorted(map(tuple, ranked_search.search(index, ranked_search.query_terms(items)).collect()))


@pytest.mark.parametrize("shard_terms", [5000, ranked_search.SHARD_TERMS])
def test_rankings_match_scores_of_all_documents(spark, odd, shard_terms):
    docs, items = read_table(spark, odd, "documents"), read_table(spark, odd, "benchmark")
    assert ranking(docs, items, shard_terms) == plain_ranking(
        docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())


def test_ranking_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 3)
    docs = docs_of(spark, [*TEXTS, *["same words twice"] * 30])
    queries = [(1, "Plain WORDS"), (2, "same"), (3, None), (4, "?!"), (5, "absent"), (6, "日本語 é"), (7, "the the")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert ranking(docs, items, 50) == plain_ranking(docs.select("doc_id", "text").collect(), queries)
    assert ranking(docs.limit(0), items, 50) == [] == ranking(docs, items.limit(0), 50)


def test_blocks_of_unlikely_documents_stay_packed(spark):
    """Once ten documents hold the rare term, blocks of a common term without any of them aren't read."""
    import numpy as np
    texts = [b"common word" + b" filler" * (i // 10) + (b" rare" if i < 20 else b"") for i in range(2000)]
    lists = {}
    words, ids, lengths = {}, [], []
    for text in texts:
        terms = ranked_search.terms_of(text)
        ids += [words.setdefault(t, len(words)) for t in terms]
        lengths.append(len(terms))
    shard = ranked_search._shard(0, list(range(2000)), lengths, list(words), np.array(ids)).to_pylist()
    spread = 10 + 90 * np.sort(lengths) * 2000 // len(ids)
    for row in shard[:-1]:
        lists[row["term"]] = ranked_search._Postings(row | {"w": {"rare": 4600}.get(row["term"], 10)}, spread)
    docs, _ = ranked_search.best_of_shard([lists["rare"], lists["common"]], 2000, 10)
    assert len(docs) >= 10 and len(lists["common"].blocks) == 16 and len(lists["common"].read) == 1
