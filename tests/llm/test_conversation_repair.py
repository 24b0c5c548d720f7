"""Repairs against a search through all edits.  All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import numpy as np

from logfold.llm import conversation_repair as repair


def cheapest(kinds: str, faults: list[int]) -> tuple[int, str]:
    """Least cost, then least audit, of all edits that lead to a proper order of roles."""
    @lru_cache(None)
    def best(i: int, written: str, inserted: int) -> tuple[int, str]:
        # what was written is told by its last role, as the order allows no other difference
        options = [(0, "")] if i == len(kinds) and written in ("", "a") else []
        proper = "a" if written == "u" else "u"
        if inserted < 2:
            options.append(add(5, "I", best(i, proper, inserted + 1)))
        if i < len(kinds):
            options.append(add(2, "D", best(i + 1, written, 0)))
            if faults[i] not in (repair.BLANK, repair.DUPLICATE):
                extra = 5 * (faults[i] == repair.TRUNCATED)
                options.append(add(1 + extra, "R", best(i + 1, proper, 0)))
                if kinds[i] == proper or (kinds[i] == "s" and not written):
                    options.append(add(extra, "K", best(i + 1, kinds[i], 0)))
        return min(options, default=(10 ** 9, ""))

    def add(cost: int, letter: str, rest: tuple[int, str]) -> tuple[int, str]:
        return cost + rest[0], letter + rest[1]

    return best(0, "", 0)


def test_audits_match_a_full_search(monkeypatch):
    source = random.Random(5)
    cases = [("".join(source.choices("suax", [1, 4, 4, 1], k=n)), source.choices(range(4), [5, 1, 1, 1], k=n))
             for n in range(12) for _ in range(60)]
    code = np.array(["suax".index(k) + 4 * f for kinds, faults in cases for k, f in zip(kinds, faults, strict=True)])
    first = np.cumsum([0, *(len(kinds) for kinds, _ in cases)])
    want = [cheapest(*case) for case in cases]
    for part in (repair.PART, 3):       # long conversations are ranked part by part
        monkeypatch.setattr(repair, "PART", part)
        cost, audits = repair.least_audits(code, first)
        assert list(zip(cost.tolist(), audits, strict=True)) == want


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "So."),
            (2, None, "assistant", "Yes."), (2, 3, "assistant", " \t"), (2, 5, "user", "cut off"), (3, 0, "user", None),
            (None, 1, None, "Well."), (None, 2, "assistant", "Well.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 AS digest", "'x' AS plan", "2 AS code")
    plans = repair.plan_repairs(turns)
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (1, 1, 0, 1, 1, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     None: (0, 0, 0, 0, 1, 1, "RK")}
    repaired = {}
    for r in sorted(repair.repaired_turns(turns, plans).collect(), key=lambda r: (r.conv_id or 0, r.position)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired[1] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]
    assert repaired[None] == [("user", "Well."), ("assistant", "Well.")] and not {2, 3} & set(repaired)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repair_digests(turns, plans).collect()}
    assert digests == {i: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired.get(i, [])).encode()).hexdigest()
                       for i in (1, 2, 3, None)}
    assert repair.repair_digests(turns.limit(0), repair.plan_repairs(turns.limit(0))).count() == 0
