"""Repaired conversations against all possible edits."""

import hashlib
import random

from tidings.llm import queries, repair


def cheapest(rows: list[tuple]) -> tuple:
    """(cost, edits, turns) of the best of all edits, tried one by one."""
    best = (10 ** 9,)

    def go(i, roles, cost, edits, turns, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and (not roles or roles.removeprefix("s") == "ua" * (len(roles) // 2) != ""):
            best = min(best, (cost, edits, turns))
        if not ("s" + roles.removeprefix("s")).startswith(("s" + "ua" * len(roles))[:len(roles.removeprefix("s")) + 1]):
            return
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, roles + role[0], cost + 3, edits + "I", turns + [(role, "")], inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            go(i + 1, roles, cost + 4, edits + "D", turns, 0)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[:1] in ("u", "a") or (role[:1] == "s" and not roles):
                    go(i + 1, roles + role[0], cost + more, edits + "K", turns + [(role, text)], 0)
                for other in ("user", "assistant"):
                    go(i + 1, roles + other[0], cost + 3 + more, edits + "R", turns + [(other, text)], 0)

    go(0, "", 0, "", [], 0)
    return best


def repaired(rows: list[tuple]) -> tuple:
    edits, turns = [], []

    def emit(letter, turn):
        edits.append(letter)
        if turn:
            turns.append(turn)

    job = repair.Repair(emit)
    for row in rows:
        job.add(*row)
    return job.end(), "".join(edits), turns


def test_equals_the_best_of_all_edits():
    rng = random.Random(1)
    for _ in range(400):
        rows = [(rng.choice(["system", "user", "assistant", "user", "assistant", " "]), f"t{i}",
                 rng.choice([None] * 4 + ["blank", "duplicate", "truncated"])) for i in range(rng.randrange(5))]
        assert repaired(rows) == cheapest(rows), rows


def test_edits_are_passed_on_early():
    rng = random.Random(2)
    passed, most = 0, 0

    def emit(letter, turn):
        nonlocal passed
        passed += letter != "I"

    job = repair.Repair(emit)
    for i in range(50000):
        job.add(rng.choice(["user", "assistant", "system"]), "x", rng.choice([None] * 5 + ["blank", "truncated"]))
        most = max(most, i + 1 - passed)
    assert most < 200


SCHEMA = "conv_id long, turn long, role string, text string, source string"


def test_faults_and_report(spark):
    # Made-up conversations.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hi?"),
            (1, 6, "user", "cut off"), (1, 6, "assistant", " \n"), (1, None, "user", None), (2, 3, None, "No role."),
            (3, 1, "user", "a."), (3, 1, "user", "a."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me!\t")]
    got = repair.repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    reports = {r["conv_id"]: r["report"] for r in got if r["report"]}
    first = reports[1]
    # the blank and the repeated turns have to go; the cut one costs less to delete than to keep with an answer
    assert tuple(first)[:7] == (2, 2, 1, 1, 1, 16, "DKKKDDD")
    assert first["sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello.").hexdigest()
    assert tuple(reports[2])[:7] == (0, 0, 0, 0, 0, 4, "D")
    assert tuple(reports[3])[:7] == (0, 0, 1, 0, 1, 7, "KDI")
    assert tuple(reports[None])[:7] == (0, 0, 0, 0, 0, 0, "KK")
    edits = sorted((r["place"], r["edit"], r["role"], r["text"]) for r in got if r["conv_id"] == 3 and not r["report"])
    assert edits == [(0, "K", "user", "a."), (1, "D", None, None), (2, "I", "assistant", "")]
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_damaged_conversations_are_all_reported(spark, tmp_path):
    rows = [(c, t, ("user", "assistant")[t % 2], f"Text {t}.", "x") for c in range(300) for t in range(c % 5 + 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    got = {r["conv_id"]: r for r in queries.repaired_conversations(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(300))
    lost = [r for r in got.values() if r["audit"] == ""]
    assert lost and all(r["cost"] == r["gaps"] == 0 and r["repaired_sha256"] == hashlib.sha256(b"").hexdigest() for r in lost)
    assert {"blank", "duplicate", "truncated"} == {f for f in ("blank", "duplicate", "truncated") if any(r[f] for r in got.values())}
