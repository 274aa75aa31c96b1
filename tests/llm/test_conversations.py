"""Conversation repair against a shortest-path search over single edits."""

import hashlib
import heapq
import random

from catalog_history.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, audit string"
SOUND = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        blank = not text.strip(conversations.SPACES)
        cut = not blank and text.rstrip(conversations.SPACES)[-1] not in ".!?"
        found.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if cut else "")
        seen.add((role, text))
    return found


def cheapest(turns, found):
    """Least cost, least edits and the repaired turns."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (at, last) in done:
            continue
        done.add((at, last))
        fitting = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, edits + "I", at, fitting[0], out + ((fitting, ""),)))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, out))
            if found[at] in ("", "truncated"):
                more = cost + (found[at] == "truncated")
                heapq.heappush(queue, (more + 2, edits + "R", at + 1, fitting[0], out + ((fitting, text),)))
                if (last, role[:1]) in SOUND:
                    heapq.heappush(queue, (more, edits + "K", at + 1, role[0], out + ((role, text),)))


def made_up(seed, count, longest):
    """Invented conversations with wrong, missing, repeated and cut turns."""
    pick, rows = random.Random(seed), []
    for conv in range(count):
        for turn in range(pick.randint(1, longest)):
            for _ in range(pick.choice((0, 1, 1, 1, 1, 2))):
                role = pick.choice(("user", "assistant", "user", "assistant", "system", "tool", None))
                text = pick.choice(("Yes.", "No!", "And then", "", None, " \t", f"Turn {turn}.", f"Why {turn}? "))
                rows.append((conv, pick.choice((turn, turn, turn, None)), role, text, "own column"))
    return rows


def test_repairs_equal_a_shortest_path_search(spark):
    rows = made_up(3, 400, 9) + [(9999, *r[1:]) for r in made_up(4, 60, 9)]  # one long conversation
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    frame = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = conversations.diagnose(frame)
    repaired = {}
    for r in sorted(conversations.repair(frame, found).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(conversations.repair(frame, found)).collect()}
    results = found.collect()
    assert len(results) == len(by_conv)
    for r in results:
        turns = sorted(by_conv[r.conv_id], key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        own = faults(turns)
        cost, edits, out = cheapest(turns, own)
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (
            gaps, own.count("blank"), own.count("duplicate"), own.count("truncated"), illegal, cost, edits)
        assert repaired.get(r.conv_id, []) == list(out)
        if out:
            assert digests[r.conv_id] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def test_rules_change_the_work_and_not_the_result(spark):
    pick = random.Random(5)
    sequences = ["".join(pick.choice("suauauaUAox") for _ in range(pick.randint(0, 40))) for _ in range(300)]
    learned = conversations.learn_grammar(spark.createDataFrame([(s, 1) for s in sequences], "turns string, n long"))
    plain = conversations.Grammar()
    assert len(learned.pairs) > 50 and len(set(learned.pairs)) == len(learned.pairs)
    assert [learned.edits(s) for s in sequences] == [plain.edits(s) for s in sequences]


def test_no_rows(spark):
    empty = spark.createDataFrame([], COLUMNS)
    found = conversations.diagnose(empty)
    assert found.count() == 0 and conversations.digests(conversations.repair(empty, found)).count() == 0
