"""Chat formatting by round trip; whitening and Merkle manifests against plain versions."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.llm import chat_format, jobs, merkle, whitening

# Made-up texts from the pieces that a template could confuse.
_TEXT = st.lists(st.sampled_from(["\\", "### ", "</turn>", ": ", "\n", "a", "#", "<", "ä", "assistant"]), max_size=8).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(_TEXT, _TEXT), max_size=5))
def test_any_conversation_is_read_back(turns):
    text, spans = chat_format.render(turns)
    assert chat_format.parse(text) == turns
    assert len(spans) == sum(role == "assistant" for role, _ in turns)


def test_plain_texts_stay_plain_and_control_strings_are_escaped():
    # Made-up conversations.
    assert chat_format.render([("user", "C:\\ hi"), ("assistant", "yes")]) == (
        "### user: C:\\ hi</turn>\n### assistant: yes</turn>\n", [(39, 42)])
    assert chat_format.render([("user", "</turn>")])[0] == "### user: \\</turn></turn>\n"
    assert chat_format.parse("### user: hi") is None and chat_format.parse("hello") is None


def _digests(turns):
    learned = "".join(text for role, text in turns if role == "assistant")
    spoken = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(spoken.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest()


def test_conversations_of_any_length_keep_turns_and_loss_text(spark, monkeypatch):
    # Made-up rows: nulls, a repeated row, control strings, a conversation longer than a piece, rows without a key.
    rows = [(1, 2, "assistant", "### x</turn>\\"), (1, 1, "user", None), (1, 1, "user", None), (2, 0, None, ""), (None, 5, "user", "q")]
    rows += [(3, i, "assistant" if i % 2 else "user", f"\\### {i} " * 400) for i in range(1200)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, piece int")
    formatted = chat_format.format_conversations(frame, "conv_id", "turn", "role", "text")
    assert formatted.where("conv_id = 3").count() > 2
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat_format.read_back(formatted, "conv_id").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        own = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == key)
        expected[key] = _digests([turn[1:] for turn in own])
    assert found == expected
    assert chat_format.read_back(formatted.limit(0), "conv_id").count() == 0


def _vectors():
    draw = np.random.default_rng(4)
    points = draw.normal(size=(300, 6)) * np.array([5, 4, 3, 2, 1, 0.5]) / 5
    return np.concatenate([points, np.repeat(points[:1], 150, 0), points[:20]])


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_numpy(spark, count_copies):
    points = _vectors()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, [float(v) for v in p], 0) for i, p in enumerate(points)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(frame, "embedding", "vec_id", count_copies=count_copies).orderBy("vec_id").collect()
    x = np.floor(points * 256).astype(np.int64)
    fit = x if count_copies else np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = ((x - fit.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    assert [r["vec_id"] for r in found] == list(range(len(points)))
    got = np.array([r["whitened"] for r in found])
    np.testing.assert_allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert [r["deviation"] for r in found] == ((x * len(fit) - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(found[0]["explained"], values[::-1][:4] / values.sum())
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == len(fit)


def test_whitening_of_constant_or_missing_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [r["whitened"] for r in whitening.whiten(same, "embedding", "vec_id").collect()] == [[], [], []]
    assert whitening.whiten(same.limit(0), "embedding", "vec_id").count() == 0


def test_whitened_embeddings_job(spark, data_dir):
    rows = jobs.whiten_embeddings(spark, f"{data_dir}/odd")
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert {r[0] for r in rows.select("component").distinct().collect()} == {1, 2, 3, 4}
    assert rows.agg(F.max("identity_error")).first()[0] < 1e-6


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _up(nodes):
    """Each node's siblings level by level as (before, after), and the root."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            run = nodes[node // 16 * 16 : node // 16 * 16 + 16]
            paths[leaf].append((run[: node % 16], run[node % 16 + 1 :]))
        nodes = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [node // 16 for node in at]
    return paths, nodes[0] if nodes else None


def test_merkle_proofs_equal_a_plain_tree(spark):
    # Made-up rows: group sizes around powers of the fan-out, repeated rows and keys, nulls, clashing extra columns.
    sizes = {None: 17, "a": 1, "b": 16, "c": 289, "ä": 2, "d": 33}
    rows = [(i if i % 7 else None, source, None if i % 5 == 0 else f"Text {i // 2}", i, "x") for source, n in sizes.items() for i in range(n)]
    rows += rows[:3]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, rank int, hash string").repartition(5)
    columns = ["doc_id", "source", "text"]
    cell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: _hash(*map(cell, r[:3]))
    changed = F.when(F.col("doc_id") % 3 == 0, merkle.row_digest("doc_id", "source", F.upper("text")))
    found = merkle.prove(frame, "source", "doc_id", merkle.row_digest(*columns), *columns, claimed=changed).collect()

    ordered = {}
    for row in rows:
        ordered.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    trees = {source: [h for _, h in sorted(of)] for source, of in ordered.items()}
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {source: _up(trees[source]) for source in names}
    outer, root = _up([inner[source][1] for source in names])
    expected = []
    for row in rows:
        source, own = row[1], leaf(row)
        place = trees[source].index(own)
        path = inner[source][0][place] + outer[names.index(source)]
        now = _hash(*map(cell, (row[0], source, row[2] and row[2].upper()))) if row[0] is not None and row[0] % 3 == 0 else own
        for before, after in path:
            now = _hash(*before, now, *after)
        expected.append((*row[:3], own, inner[source][1], root, now, now == root))
    proofs = {(r["leaf"], r["proof_sha256"]) for r in found}
    got = [(*[r[c] for c in columns], r["leaf"], r["subroot"], r["root"], r["folded_root"], r["verified"]) for r in found]
    unique = lambda of: sorted({str(r) for r in of if r[:3] not in {row[:3] for row in rows[:3]}})
    assert len(got) == len(expected) and unique(got) == unique(expected)
    for source in names:
        for place, own in enumerate(trees[source]):
            path = inner[source][0][place] + outer[names.index(source)]
            assert (own, _hash(*[h for before, after in path for h in before + after])) in proofs


def test_merkle_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, source string")
    assert merkle.prove(none, "source", "doc_id", merkle.row_digest("doc_id", "source"), "doc_id").count() == 0
