"""Prefix trie, conversation repair and line quality against brute-force versions.

All texts and turns are made up for the tests.
"""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from caseflow.llm.line_quality import FEATURES, LineField, fit_line_field, line_features, line_quality
from caseflow.llm.prefix_trie import conversation_paths, prefix_trie, shared_prefixes
from caseflow.llm.turn_repair import repair_summaries, repair_turns

TURNS = "conv_id long, turn long, role string, text string, extra int, n long"
ROLES = ("system", "user", "assistant")


def turn_frame(spark, conversations, parts=4):
    """A row per turn; "n" clashes with a name used inside.  A conversation without turns has one null row."""
    rows = [(c, i, role, text, 1, 2) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 1, 2) for c, turns in conversations.items() if not turns]
    return spark.createDataFrame(rows, TURNS).repartition(parts)


def brute_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(prefix))))
        rows[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), sha256(ends.encode()).hexdigest())
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Shared beginnings, copies, a conversation within another, a long one and one without turns."""
    rng = random.Random(4)
    made = {c: [(ROLES[rng.randint(0, 2)], rng.choice(["", "yes.", "é no"])) for _ in range(rng.randint(0, 6))]
            for c in range(100, 180)}
    made |= {c: made[100] for c in range(300, 340)}
    made[400] = [("user", f"turn {i}") for i in range(60)]
    made[401] = made[400][:30]
    made[402] = []
    return made


def test_trie_matches_brute_force(spark, conversations):
    found = shared_prefixes(turn_frame(spark, conversations)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == brute_trie(conversations)
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)


@pytest.mark.parametrize("shard_nodes", [2, 7, 100])
def test_trie_is_the_same_in_small_shards(spark, conversations, shard_nodes):
    paths = conversation_paths(turn_frame(spark, conversations))
    assert sorted(map(repr, prefix_trie(paths, shard_nodes).collect())) == sorted(map(repr, prefix_trie(paths).collect()))


def test_trie_without_conversations(spark):
    assert shared_prefixes(turn_frame(spark, {})).count() == 0


def test_null_roles_and_texts_are_empty_in_the_trie(spark):
    rows = [(1, 5, None, "a", 0, 0), (2, None, "", None, 0, 0), (2, 1, None, "a", 0, 0), (3, 0, "", "a", 0, 0)]
    found = {(r.conv_id, r.depth): r.n_convs for r in shared_prefixes(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(1, 0): 3, (1, 1): 3}


def cheapest_repair(turns):
    """(cost, audit, result) over all edit sequences with up to one insertion at each place."""
    def faults():
        seen = set()
        for turn in turns:
            text = turn[1].strip(" \t\n\x0b\x0c\r")
            yield "go" if not text or turn in seen else "cut" if text[-1] not in ".!?" else ""
            seen.add(turn)

    best = None
    marks = list(faults())
    choices = [[("D", 4, None)] + ([] if m == "go" else [
        ("K", 3 * (m == "cut"), t), *(("R", 3 + 3 * (m == "cut"), (role, t[1])) for role in ROLES[1:])])
        for t, m in zip(turns, marks)]
    inserts = [("", 0, None), *(("I", 3, (role, "")) for role in ROLES[1:])]
    for edits in product(*(x for own in choices for x in (inserts, own)), inserts):
        made = [e[2] for e in edits if e[2]]
        roles = "".join(role[:1] for role, _ in made)
        body = roles.removeprefix("s")
        if body == "ua" * (len(body) // 2) and (body or not roles):
            way = (sum(e[1] for e in edits), "".join(e[0] for e in edits), made)
            best = way if best is None or way[:2] < best[:2] else best
    return best


def test_repairs_match_brute_force(spark):
    rng = random.Random(7)
    made = {c: [(rng.choice([*ROLES, "tool"]), rng.choice(["Yes.", "No!", "cut off", " \n", "Why?  "]))
                for _ in range(rng.randint(1, 3))] for c in range(80)}
    found = {r.conv_id: r for r in repair_summaries(turn_frame(spark, made)).collect()}
    for c, turns in made.items():
        cost, audit, result = cheapest_repair(turns)
        assert (found[c].cost, found[c].audit) == (cost, audit), turns
        assert found[c].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()


def test_repair_counts_and_edits(spark):
    rows = [(1, 2, "user", "Hello.", 0, 0), (1, 2, "user", "Hello.", 0, 0), (1, None, "system", None, 0, 0),
            (1, 6, None, "and then", 0, 0)]
    turns = spark.createDataFrame(rows, TURNS)
    found = repair_summaries(turns).first()
    assert found[:8] == (1, 3, 1, 1, 1, 2, 4 + 0 + 4 + 6, "DKDR")
    assert [(r.edit, r.role, r.text) for r in repair_turns(turns).filter("edit != 'D'").collect()] == [
        ("K", "user", "Hello."), ("R", "assistant", "and then")]
    assert repair_summaries(turns.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_pieces(spark):
    turns = [(ROLES[1 + i % 2], f"Turn {i}.") for i in range(5000)]
    del turns[2500]
    found = repair_summaries(turn_frame(spark, {1: turns})).first()
    assert (found.cost, len(found.audit), found.audit.count("K")) == (3, 5000, 4999)


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(5)
    field = LineField(rng.normal(size=FEATURES), rng.normal(size=(2, 2)))
    lines = (rng.random((6, FEATURES)) > 0.7).astype(np.uint8)
    total, good, pairs = 0.0, np.zeros(6), np.zeros((2, 2))
    for labels in product((0, 1), repeat=6):
        steps = list(zip(labels, labels[1:]))
        weight = np.exp((lines @ field.weights) @ np.array(labels) + sum(field.steps[s] for s in steps))
        total += weight
        good += weight * np.array(labels)
        for s in steps:
            pairs[s] += weight
    own, before, after = field.chances(lines)
    assert field.marginals(before, after) == pytest.approx(good / total)
    assert field.label_pairs(own, before, after) == pytest.approx(pairs / total)


def test_line_features_of_odd_texts():
    for text in (None, "", " ", "\n\n", "é", "A\n" * 3, "word " * 100_000):
        features, lengths = line_features(text)
        assert len(features) == len(lengths) == (text or "").count("\n") + 1
        assert lengths.sum() + len(lengths) == len((text or "").encode()) + 1


def test_line_quality_of_new_texts(spark):
    rng = random.Random(6)
    words = "the stone and river of winter with light on water".split()

    def text(good):
        lines = [" ".join(rng.choices(words, k=12)) + "." for _ in range(4)]
        return "\n".join(lines if good else lines[:1] + [line.upper().replace(" ", "!! ") for line in lines[1:]])

    rows = [(i, text(i % 2), i % 2) for i in range(80)] + [(90, None, 1), (91, "", 1), (92, "x" * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = fit_line_field(docs.filter("doc_id < 60").drop("quality"), docs.filter("doc_id < 60").drop("text"))
    scored = {r.doc_id: r.score for r in docs.select("doc_id", line_quality("text", field).alias("score")).collect()}
    assert all((scored[i] > 0.5) == bool(i % 2) for i in range(60, 80))
    assert scored[90] == scored[91] and all(0 <= s <= 1 for s in scored.values())
    nothing = fit_line_field(docs.limit(0).drop("quality"), docs.limit(0).drop("text"))
    assert nothing.quality("any text") == 0.5
