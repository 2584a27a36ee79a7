"""Repair of conversations against all possible edits, and the summaries drawn from the log."""

import hashlib
import random
import re

import pytest

from quipu.llm import conversation_repair as R
from quipu.llm.conversation_repair import Turn

PROPER = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the best repair, by trying every sequence of edits up to deleting all."""
    best = (3 * len(turns), "D" * len(turns))

    def go(at: int, cost: int, letters: str, roles: str) -> None:
        nonlocal best
        if cost > best[0] or len(letters) > len(turns) + 6:
            return
        if at == len(turns) and PROPER.fullmatch(roles):
            best = min(best, (cost, letters))
        for role in "ua":
            go(at, cost + 2, letters + "I", roles + role)
        if at < len(turns):
            t = turns[at]
            go(at + 1, cost + 3, letters + "D", roles)
            if t.fault not in ("blank", "duplicate"):
                extra = t.fault == "truncated"
                go(at + 1, cost + extra, letters + "K", roles + (t.role[:1] or "?"))
                for role in "ua":
                    go(at + 1, cost + 2 + extra, letters + "R", roles + role)

    go(0, 0, "", "")
    return best


def made_up(seed: int, n: int) -> list[Turn]:
    """Invented turns with faults."""
    r = random.Random(seed)
    return [Turn(i, r.choice(["user", "assistant", "user", "assistant", "system", " ", ""]), f"t{i}.", r.choice([None, None, None, "blank", "duplicate", "truncated"]))
            for i in range(n)]


@pytest.mark.parametrize("modulus", [R.HASH_MODULUS, 3])
def test_repair_is_the_cheapest_and_first_of_all(monkeypatch, modulus):
    """Also when hashes collide all the time."""
    monkeypatch.setattr(R, "HASH_MODULUS", modulus)
    for seed in range(150):
        turns = made_up(seed, seed % 5)
        log = list(R.edit_log(turns))
        cost, *_ = [R.summary((i, *e) for i, e in enumerate(log, 1))[5]]
        assert (cost, "".join(e[0] for e in log)) == cheapest(turns), turns
        assert PROPER.fullmatch("".join(e[4][0] for e in log if e[0] != "D"))


def test_long_conversations_are_written_as_they_settle(monkeypatch):
    turns = made_up(7, 3_000)
    whole = list(R.edit_log(turns))
    monkeypatch.setattr(R, "HOLD", 3)
    held, taken, most = 0, 0, 0

    def counted():
        nonlocal taken
        for t in turns:
            taken += 1
            yield t

    again = []
    for entry in R.edit_log(counted()):
        again.append(entry)
        held += entry[0] != "I"
        most = max(most, taken - held)
    assert again == whole and most < 100


def test_log_and_summary(spark):
    # Invented chat turns, some of them broken on purpose.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 5, "user", " \t\n"), (1, 6, "user", "and"),
            (2, None, None, None), (3, 4, "system", "Be kind."), (3, 4, "system", "Be kind."), (None, 1, "assistant", "Alone."), (4, None, "user", "é! "),
            (5, 1, "user", "no break!\u00a0")]
    turns = spark.createDataFrame([(*r, "kept", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, step int")
    log = R.repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in R.summaries(log).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (3, 1, 1, 1, 2, 9, "KKDDD", digest("user:Hi.\nassistant:Yes?")), 2: (0, 1, 0, 0, 0, 3, "D", digest("")),
                   3: (0, 0, 1, 0, 1, 6, "DD", digest("")), None: (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:Alone.")),
                   4: (0, 0, 0, 0, 0, 2, "KI", digest("user:é! \nassistant:")),
                   5: (0, 0, 0, 1, 0, 3, "D", digest(""))}
    kept = log.where("conv_id = 1 and edit <> 'D'").orderBy("step").select("role", "text").collect()
    assert [tuple(r) for r in kept] == [("user", "Hi."), ("assistant", "Yes?")]
    assert R.summaries(R.repair(turns.where("false"))).collect() == []
    with pytest.raises(Exception, match="in order"):
        R.summaries(log.coalesce(1).orderBy("step", "conv_id")).collect()
