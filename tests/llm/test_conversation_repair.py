"""Conversation repair against an exhaustive search over edits. All chat turns here are made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from adlens.llm.conversation_repair import cheapest_edits, message_faults, repair_conversation

SOUND = re.compile(r"(s?(ua)+)?")


def by_search(roles, faults):
    """The smallest (cost, letters) over all edits with up to two insertions in each gap."""
    best = None
    gaps = [[""], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    options = []
    for role, fault in zip(roles, faults):
        extra = 3 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [("K", extra, role[:1] or "?"), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
        options.append([("D", 4, ""), *kept])
    for chosen in itertools.product(*options):
        for inserted in itertools.product(gaps, repeat=len(roles) + 1):
            letters, initials, cost = "", "", 0
            for i in range(len(roles) + 1):
                new = "".join(inserted[i])
                letters, initials, cost = letters + "I" * len(new), initials + new, cost + 3 * len(new)
                if i < len(roles):
                    letters, cost, initials = letters + chosen[i][0], cost + chosen[i][1], initials + chosen[i][2]
            if (best is None or (cost, letters) < best) and SOUND.fullmatch(initials):
                best = cost, letters
    return best


def test_edits_equal_an_exhaustive_search():
    r = random.Random(1)
    for n in (0, 1, 1, 2, 2, 2, *[3] * 25):
        roles = [r.choice(["system", "user", "assistant", "user", "assistant", "", "tool"]) for _ in range(n)]
        faults = [r.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(roles, faults) == by_search(roles, faults), (roles, faults)


def test_faults_come_in_order_of_blank_duplicate_truncated():
    roles, texts = ["user"] * 6 + ["assistant"], ["Hi.", "Hi.", " \t", " \t", "no end", "no end\n", "Hi."]
    assert message_faults(roles, texts) == ["", "duplicate", "blank", "blank", "truncated", "truncated", ""]


def test_repaired_conversations(spark):
    talks = {
        1: [(0, "user", "Is it open?"), (1, "assistant", "Yes.")],
        2: [(3, "assistant", "Yes."), (None, "user", "Is it open?"), (3, "assistant", "Yes.")],
        3: [(0, "user", "Is it open?"), (4, "user", "Hello!")],
        4: [], 5: None, 6: [(None, None, None)],
        7: [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)],
    }
    rows = spark.createDataFrame(list(talks.items()), "id int, messages array<struct<turn: bigint, role: string, text: string>>")
    got = {x.id: x.r for x in rows.select("id", repair_conversation(F.col("messages")).alias("r")).collect()}
    short = {i: (x.gaps, x.blank, x.duplicate, x.truncated, x.illegal, x.cost, x.audit) for i, x in got.items()}
    assert short[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert short[2] == (0, 0, 1, 0, 1, 4, "KKD")
    assert short[3] == (3, 0, 0, 0, 1, 3, "KR")
    assert short[4] == short[5] == (0, 0, 0, 0, 0, 0, "") and got[4].repaired == []
    assert short[6] == (0, 1, 0, 0, 0, 4, "D")
    assert short[7] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    assert [tuple(m) for m in got[3].repaired] == [("user", "Is it open?"), ("assistant", "Hello!")]
    assert rows.limit(0).select(repair_conversation(F.col("messages"))).count() == 0
