"""Conversation repair against trying all edits."""

import hashlib
import re
from itertools import product

import numpy as np

from vinlake.llm.repair import Repair, conversation_edits, repair_report

ROWS = "conv_id long, turn long, role string, text string, source string"
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def cheapest(rows):
    """(cost, audit, repaired turns) by trying every edit of every row and up to two inserted turns between."""
    seen, options = set(), []
    for role, text in rows:
        said = text.strip(SPACE)
        must_go = not said or (role, text) in seen
        seen.add((role, text))
        extra = 0 if must_go or said[-1] in ".!?" else 5
        choices = [(2, "D", [])]
        if not must_go:
            choices += [(extra, "K", [(role, text)]), (1 + extra, "R", [("user", text)]), (1 + extra, "R", [("assistant", text)])]
        options.append(choices)
    gap = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    steps = [gap]
    for choices in options:
        steps += [choices, gap]
    best = None
    for picked in product(*steps):
        turns = [t for _, _, out in picked for t in out]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
            found = (sum(cost for cost, _, _ in picked), "".join(edits for _, edits, _ in picked), turns)
            best = min(best, found) if best else found
    return best


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = np.random.default_rng(5)
    texts = ["Yes.", "No", "Why?", " ", "", "Yes.", "Go on!\n", "é"]
    conversations = [[(str(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "])), str(rng.choice(texts)))
                      for _ in range(rng.integers(1, 4))] for _ in range(150)]
    rows = [(i, turn, role, text, "x") for i, turns in enumerate(conversations) for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    found = {r["conv_id"]: r for r in repair_report(table, table).collect()}
    for i, turns in enumerate(conversations):
        cost, audit, repaired = cheapest(turns)
        said = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit), turns
        assert found[i]["repaired_sha256"] == hashlib.sha256(said.encode()).hexdigest(), turns


def plain_repair(roles):
    """(cost, edits) of long conversations of sound texts, comparing whole chains of edits."""
    follows = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
    best = {"": (0, "")}
    for role in roles:
        for _ in range(2):  # turns inserted before the next row
            for state, (cost, edits) in list(best.items()):
                for new in "ua":
                    if state in follows[new]:
                        best[new] = min(best.get(new, (1e9, "")), (cost + 5, edits + "I"))
        after = {}
        for state, (cost, edits) in best.items():
            options = [(state, 2, "D")] + [(new, int(new != role), "K" if new == role else "R")
                                           for new in {role, "u", "a"} if new in follows and state in follows[new]]
            for new, price, edit in options:
                after[new] = min(after.get(new, (1e9, "")), (cost + price, edits + edit))
        best = after
    ends = [(cost + 5 * n, edits + "I" * n) for state, n in (("", 0), ("a", 0), ("u", 1), ("s", 2)) if state in best
            for cost, edits in [best[state]]]
    return min(ends)


def test_long_conversations_and_what_stays_open():
    rng = np.random.default_rng(6)
    for weights, most_open in (([0.05, 0.5, 0.45], 60), ([0, 1, 0], 1_001), ([0.4, 0.3, 0.3], 200)):
        roles = "".join(rng.choice(list("sua"), 1_001, p=weights))
        repair, edits, widest = Repair(), [], 0
        for turn, role in enumerate(roles):
            edits += repair.add(turn, {"s": "system", "u": "user", "a": "assistant"}[role], f"{turn}.", False)
            widest = max(widest, turn + 1 - sum(e[0] != "I" for e in edits))
        edits += repair.finish()
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == plain_repair(roles)
        assert widest <= most_open


def test_odd_conversations(spark):
    nothing = spark.createDataFrame([], ROWS)
    assert conversation_edits(nothing).count() == 0
    ids = spark.createDataFrame([(7,), (7,), (8,), (None,)], "conv_id long")
    rows = spark.createDataFrame([
        (8, None, "user", "a.", "x"), (8, 3, "assistant", "b.", "x"), (8, 3, "assistant", "b.", "x"), (8, 6, None, None, "x"),
        (None, None, "user", None, "x")], ROWS)
    assert repair_report(nothing, nothing).count() == 0
    found = {r["conv_id"]: r for r in repair_report(rows, ids).collect()}
    empty = hashlib.sha256().hexdigest()
    assert tuple(found[7]) == (7, 0, 0, 0, 0, 0, 0, "", empty)
    assert tuple(found[8]) == (8, 2, 1, 1, 0, 2, 4, "KKDD", hashlib.sha256(b"user:a.\nassistant:b.").hexdigest())
    assert tuple(found[None]) == (None, 0, 1, 0, 0, 0, 2, "D", empty)
