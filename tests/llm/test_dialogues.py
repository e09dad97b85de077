"""Conversation repair against a search through all edits. All turns are made up."""

import random
import re
from itertools import combinations, product

from lakekit.llm import dialogues

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns, inserts: int = 2):
    """Cost and edits of all repairs with at most so many inserted turns."""
    for k in range(inserts + 1):
        for places in combinations(range(len(turns) + k), k):
            for choice in product("DKR", repeat=len(turns)):
                left, found = iter(zip(choice, turns)), [("", 0, "")]
                for place in range(len(turns) + k):
                    if place in places:
                        found = [(roles + new, cost + 5, edits + "I") for roles, cost, edits in found for new in "ua"]
                        continue
                    edit, (role, fault) = next(left)
                    if edit == "D":
                        found = [(roles, cost + 2, edits + "D") for roles, cost, edits in found]
                    elif fault in "bd":
                        found = []
                    else:
                        price = 5 * (fault == "t") + (edit == "R")
                        found = [(roles + new, cost + price, edits + edit) for roles, cost, edits in found for new in ("ua" if edit == "R" else role)]
                yield from ((cost, edits) for roles, cost, edits in found if SOUND.fullmatch(roles))


def test_cheapest_edits_equal_a_search_through_all():
    draw = random.Random(5)
    for _ in range(200):
        turns = tuple(draw.choice("suauua-") + draw.choice(".....btd") for _ in range(draw.randint(0, 4)))
        assert dialogues.cheapest_edits(turns) == min(every_repair(turns))


def test_long_conversation():
    turns = ("s.", *("u.", "a.") * 30_000, "u.")
    assert dialogues.cheapest_edits(turns) == (2, "K" * 60_001 + "D")


def test_faults_and_repair_of_a_table(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "user", "Hi?"), (1, 4, "assistant", "Hello!"),
        (2, 0, "user", " \t"), (2, 0, "user", " \t"), (None, None, None, None), (None, None, "assistant", "A "),
        (3, 5, "assistant", "Yes."), (3, 2, "user", "No."),
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in dialogues.repair_conversations(turns).collect()}
    assert tuple(found[1])[1:8] == (1, 0, 1, 0, 1, 2, "KKDK")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello!")]
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", [])
    assert tuple(found[None])[1:] == (0, 1, 0, 1, 1, 4, "DD", [])
    assert tuple(found[3])[1:8] == (2, 0, 0, 0, 0, 0, "KK")
    assert dialogues.repair_conversations(turns.limit(0)).count() == 0
