"""Chat formatting: folding of events, and an exact round trip through the template."""

import hashlib
from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm import chat
from quotelake.llm.jobs import chat_digest
from quotelake.sources.tables import read_table

EVENTS = "conversation long, message long, seq long, kind string, role string, text string"


def folded(spark, rows):
    return {r.conversation: [(t.role, t.text) for t in r.turns]
            for r in chat.fold_events(spark.createDataFrame(rows, EVENTS)).collect()}


def test_deltas_edits_and_regenerations(spark):
    # A conversation made up for the test, its events out of order.
    rows = [(1, 2, 3, "delta", None, "lo"), (1, 2, 2, "start", "assistant", "Hel"), (1, 1, 1, "start", "user", "Hi"),
            (1, 3, 4, "start", "user", "dropped"), (1, 2, 5, "regenerate", None, "Good "),
            (1, 2, 6, "delta", None, "day"), (1, 3, 7, "start", "user", "Thanks"), (1, 1, 8, "edit", None, "Hey"),
            (1, 1, 9, "delta", None, "!"), (2, 1, 1, "start", None, None)]
    assert folded(spark, rows) == {1: [("user", "Hey!"), ("assistant", "Good day"), ("user", "Thanks")], 2: [("", "")]}
    assert folded(spark, rows[:0]) == {}


def test_late_deltas_of_discarded_messages_vanish(spark):
    # Made up for the test: message 3 is discarded, still receives text, and is begun anew in one conversation.
    rows = [(c, *e) for c in (1, 2) for e in (
        (1, 1, "start", "user", "Hi"), (2, 2, "start", "assistant", "Hello"), (3, 3, "start", "user", "How"),
        (2, 4, "regenerate", None, "Good day"), (3, 5, "delta", None, " are you"))]
    rows += [(2, 3, 6, "start", "user", "Bye"), (2, 3, 7, "delta", None, "!")]
    assert folded(spark, rows) == {1: [("user", "Hi"), ("assistant", "Good day")],
                                   2: [("user", "Hi"), ("assistant", "Good day"), ("user", "Bye!")]}


# Control strings made up for the test, whole and in parts.
PARTS = st.sampled_from(["<", "\\", "/s>", "s>", "|im_start|>", "|im_end|>", "|newline|>", "[", "/INST]", "INST]",
                         "\n", " ", "é", "𝄞", "a", "$1"])
TEXTS = st.lists(PARTS, max_size=12).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(TEXTS, TEXTS), max_size=4), min_size=1, max_size=40))
def test_round_trip(spark, conversations):
    turns = "array<struct<role:string,text:string>>"
    made = chat.render(spark.createDataFrame(list(enumerate(conversations)), f"id int, turns {turns}"))
    segments = F.col("segments")
    for r in made.select("id", chat.parse(chat.formatted(segments)).alias("back"),
                         F.transform("turns", lambda t: chat.escape(t["text"])).alias("escaped")).collect():
        assert [tuple(t) for t in r.back] == conversations[r.id]
        assert not any(c in e for e in r.escaped for c in ("</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>"))


def test_job_reads_back_all_conversations(spark, data_root):
    table = read_table(spark, f"{data_root}/odd", "conversations")
    rows = sorted(table.select("conv_id", "turn", "role", "text").collect(),
                  key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    want = {}
    for conv, turns in groupby(rows, key=lambda r: r.conv_id):
        turns = list(turns)
        said = "".join(f"{t.role or ''}\n{t.text or ''}\n" for t in turns)
        loss = "".join(t.text or "" for t in turns if t.role == "assistant")
        want[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                      hashlib.sha256(loss.encode()).hexdigest())
    got = chat_digest(table).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want
    assert len(got) == len(want)
