"""Vector groups, token alignment and conversation repair against brute force, on
small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from docshift.llm import conversation_repair as cr
from docshift.llm import token_alignment, vector_duplicates

# -- vectors ------------------------------------------------------------------


def made_up_vectors() -> list[tuple]:
    """Random vectors, tight and loose groups of copies, and odd rows."""
    rng = np.random.default_rng(4)
    out = list(rng.normal(size=(300, 16)))
    for spread, copies in ((0.0, 40), (0.02, 120), (0.07, 60), (0.11, 25)):
        out += list(rng.normal(size=16) / 4 + rng.normal(size=(copies, 16)) * spread)
    out += [out[0] * 1e200, out[1] * 1e-200, -out[2]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15,
           [1.0, 2.0], [2.0, 4.0]]
    rows = [v.tolist() for v in out] + odd
    random.Random(3).shuffle(rows)
    return [(i, v, "clash") for i, v in enumerate(rows)]


def brute_force_groups(rows) -> dict[int, tuple[int, int]]:
    usable = {i: np.array(v) for i, v, _ in rows
              if v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: (w := v / np.abs(v).max()) / np.linalg.norm(w) for i, v in usable.items()}
    links = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9}
             for i in unit}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(links.get(i, ())), min(seen))
    return out


@pytest.mark.parametrize("block,partitions", [(1024, 3), (16, 40)])
def test_vector_groups_equal_brute_force(spark, monkeypatch, block, partitions):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string").repartition(partitions)
    got = {r.vec_id: r for r in vector_duplicates.vector_groups(vectors).collect()}
    want = brute_force_groups(rows)
    assert got.keys() == want.keys()
    found, there = sum(r.n_links for r in got.values()), sum(n for n, _ in want.values())
    assert 0.9 * there <= found <= there
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(got[i].component_id == c for i, (_, c) in want.items()) >= 0.98 * len(want)
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_duplicates.vector_groups(empty).collect() == []
    twice = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, None)], "vec_id long, embedding array<float>")
    assert len(vector_duplicates.vector_groups(twice).collect()) == 3


def test_nearest_lattice_points():
    x = np.random.default_rng(2).normal(0, 2, (500, 8))
    point = vector_duplicates.nearest_points(x)
    around = point[:, None] + vector_duplicates.AROUND
    assert (((x - point) ** 2).sum(1) <= ((x[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()
    assert (np.abs(vector_duplicates.AROUND @ vector_duplicates.AROUND.T).max(1) == 2).all()


# -- tokens -------------------------------------------------------------------

TEXTS = ["The cat sat.\nOn  the   mat, naïvely — it’s 12,345 cats!", "", None, " ", "  two  ", "x", "a b c d e",
         "<|endoftext|> and <s> </s> stay text", "trailing ", "\n\n", "日本語 テキスト ok", "tab\tand nbsp   em",
         "not given ▁ back", "z" * 5000, "The cat sat on the mat " * 300, "emoji 😀😀 end", "nul\x00 byte", "\x1f \x1f a"]


def alignments_of_whole_texts(texts, folder):
    """Groups and linked ids by encoding each text in one piece."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: x for x, c in enumerate(token_alignment._byte_alphabet())}
    values = list(token_alignment._byte_alphabet().values())
    out = []
    for text in texts:
        left = a.encode(" " + text, add_special_tokens=False) if text else None
        right = b.encode(text) if text else []
        tokens = [bytes(values[letters[c]] for c in t) for t in left.tokens] if left else []
        pieces = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                  for p in map(b.id_to_piece, right)]
        whole = b" " + (text or "").encode()
        if not text or b"".join(tokens) != whole or b"".join(pieces) != whole:
            out.append(None)
            continue
        groups, group, size = [], ([], []), [0, 0]
        rest = [list(zip(left.ids, map(len, tokens))), list(zip(right, map(len, pieces)))]
        while rest[0] or rest[1]:
            k = 0 if size[0] <= size[1] and rest[0] else 1
            i, n = rest[k].pop(0)
            group[k].append(i)
            size[k] += n
            if size[0] == size[1]:
                groups.append(group)
                group = ([], [])
        out.append((len(left.ids), len(right), groups))
    return out


def test_alignment_equals_that_of_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    want = alignments_of_whole_texts(TEXTS, folder)
    count = Counter((a[-1], b[-1]) for x in want if x for a, b in x[2])
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    got = {r.doc_id: r for r in token_alignment.align_tokens(docs.repartition(3), *files).collect()}
    hashes = {r.doc_id: r.groups for r in token_alignment.alignment_digests(docs, *files).collect()}
    assert sum(x is None for x in want) == 3
    for i, x in enumerate(want):
        row = got[i]
        if x is None:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == (0,) * 6 + ("",)
            assert hashes[i] == ""
            continue
        links = [(a[-1], b[-1]) for a, b in x[2]]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in x[2])
        assert row.groups == text and hashes[i] == hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (x[0], x[1], len(links), len(links))
        assert row.n_best == sum(count[p] == best[p[1]] for p in links) and row.count_sum == sum(count[p] for p in links)
    empty = docs.filter("doc_id < 0")
    assert token_alignment.align_tokens(empty, *files).collect() == []


# -- conversations (made up for the test) -------------------------------------


def all_cheapest(letters: str) -> tuple[int, str]:
    """The least cost and first edits by name over every sequence of edits, by trying
    edits in order of cost."""
    state = {(0, ""): {""}}  # (turns done, roles) -> edits
    frontier = {0: {(0, "", "")}}
    sound = re.compile("(s?(ua)+)?")
    cost = 0
    while True:
        todo, seen, complete = list(frontier.pop(cost, ())), set(), []
        while todo:
            k, roles, edits = todo.pop()
            if (k, roles, edits) in seen:
                continue
            seen.add((k, roles, edits))
            if k == len(letters) and sound.fullmatch(roles):
                complete.append(edits)
            moves = [(3, k, roles + r, edits + "I") for r in "ua"]
            if k < len(letters):
                letter = letters[k]
                moves.append((4, k + 1, roles, edits + "D"))
                if letter != "x":
                    extra = 3 if letter.isupper() or letter == "_" else 0
                    moves += [(3 + extra, k + 1, roles + r, edits + "R") for r in "ua"]
                    moves.append((extra, k + 1, roles + letter.lower().replace("_", "-"), edits + "K"))
            for price, *move in moves:
                if re.fullmatch("s?(ua)*u?", move[1]):
                    if price:
                        frontier.setdefault(cost + price, set()).add(tuple(move))
                    else:
                        todo.append(tuple(move))
        if complete:
            return cost, min(complete)
        cost += 1


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(6)
    for _ in range(150):
        letters = "".join(rng.choice("suauauaSUA-_x") for _ in range(rng.randrange(1, 6)))
        cost, edits = cr.cheapest_edits(letters)
        assert (cost, "".join(edits)) == all_cheapest(letters), letters


def made_up_turns() -> list[tuple]:
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Cut off", " ", "", None, "Why? \n", "é.", "The same."]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(texts)) for c in range(40) for _ in range(rng.randrange(1, 25))]
    return rows + rows[:30] + [(None, 1, "user", "Hm."), (None, 2, "assistant", "So?")]


def test_long_conversations_are_repaired_like_short_ones(spark):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string").repartition(4)
    whole = {r.conv_id: r for r in cr.repair_report(turns).collect()}
    assert len(whole) == 41
    assert {r.conv_id: r for r in cr.repair_report(turns, block_turns=5).collect()} == whole
    parts = cr.repair_conversations(turns, block_turns=5).orderBy("conv_id", "part").collect()
    assert max(r.part for r in parts) > 1
    repaired = {}
    for r in parts:
        repaired.setdefault(r.conv_id, []).extend(r.repaired)
    for conv_id, lines in repaired.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == whole[conv_id].repaired_sha256


def test_faults_of_a_conversation(spark):
    turns = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Hi"),
             (1, None, "assistant", " ")]
    row = cr.repair_report(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 1, 1, 2)
    assert (row.cost, row.audit) == (11, "DKKDK")
    assert row.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi").hexdigest()
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.repair_report(empty).collect() == []
