import hashlib
import random
from functools import lru_cache
from itertools import product

from logingest.llm.conversation_repair import cheapest_edits, repair_conversations

INITIALS = "sua?"


def _brute_force(codes):
    """The least (cost, edits) over all edits, with at most three insertions in a row."""
    def fits(role, last):
        return {"s": last == "", "u": last in ("", "s", "a"), "a": last == "u"}.get(role, False)

    @lru_cache(None)
    def rest(at, last, inserted):
        found = [(0, "")] if at == len(codes) and last in ("", "a") else []
        steps = [(3, "I", at, role, inserted + 1) for role in "ua" if inserted < 3 and fits(role, last)]
        if at < len(codes):
            role, fault = INITIALS[codes[at] // 3], codes[at] % 3
            steps.append((4, "D", at + 1, last, 0))
            if fault != 1:
                extra = 3 if fault == 2 else 0
                steps += [(extra, "K", at + 1, role, 0)] if fits(role, last) else []
                steps += [(3 + extra, "R", at + 1, new, 0) for new in "ua" if fits(new, last)]
        for cost, edit, *after in steps:
            if (further := rest(*after)) is not None:
                found.append((cost + further[0], edit + further[1]))
        return min(found, default=None)

    return rest(0, "", 0)


def test_cheapest_edits_of_all_short_conversations():
    for length in range(4):
        for codes in product(range(12), repeat=length):
            assert cheapest_edits(bytes(codes)) == _brute_force(codes)


def test_cheapest_edits_across_blocks():
    rng = random.Random(3)
    for length in (10, 63, 64, 65, 150, 200):
        codes = tuple(rng.randrange(12) for _ in range(length))
        assert cheapest_edits(bytes(codes)) == _brute_force(codes)


def test_repair(spark):
    # Invented chat turns, damaged on purpose.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "First?"), (2, 0, "user", "First?"), (2, 3, "assistant", "It breaks"),
        (3, None, None, None), (3, 5, "user", " \t\n"),
        (4, 1, "assistant", "Yes."),
    ]
    found = {r.conv_id: r for r in repair_conversations(
        spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")).collect()}

    def digest(*messages):
        return hashlib.sha256("\n".join(messages).encode()).hexdigest()

    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi there.", "assistant:Hello!"))
    assert tuple(found[2])[1:] == (2, 0, 1, 1, 1, 7, "KDK", digest("user:First?", "assistant:It breaks"))
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 8, "DD", digest())
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes."))


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
