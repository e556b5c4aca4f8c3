"""The messages are made up for the test."""

from kpiforge.llm.quotations import conversations, link_replies

SCHEMA = "message_id string, sent long, text string, depth string, parent_id string"


def messages(spark, rows):
    return spark.createDataFrame([(*r, "d", "p") for r in rows], SCHEMA)


def test_threads_without_quotes(spark):
    rows = [
        ("a", 1, "Shall we meet on Monday?\n\nBring the  plans."),
        ("b", 2, "Monday works.\n\nOn Sunday, A wrote:\n> shall we meet on monday?\n>\n> Bring the plans."),
        ("c", 3, "See you.\nB wrote:\n> Monday works.\n>> Shall we meet on Monday?\n>>\n>> Bring the plans."),
        ("d", 4, "> Bring the plans.\nWhich ones?"),
        ("e", 5, "Something else"),
        ("f", 6, None), ("g", 7, ""), ("h", 8, "> words nobody wrote\nOdd."), (None, 9, "no id"), ("i", None, "> Something else\nundated"),
    ]
    found = {r["message_id"]: (r["conversation_id"], r["depth"], r["parent_id"], r["text"]) for r in conversations(messages(spark, rows)).collect()}
    assert found["b"] == ("a", 1, "a", "Monday works.") and found["c"] == ("a", 2, "b", "See you.")
    assert found["d"] == ("a", 1, "a", "Which ones?")
    assert found["f"] == ("f", 0, None, "") and found["h"] == ("h", 0, None, "Odd.")
    assert sorted(found) == list("abcdefghi")


def test_shared_phrases_give_one_parent(spark):
    """Hundreds of messages say the same; a quote of it links to the first of them only."""
    rows = [(f"m{i:04d}", i, "Thanks") for i in range(500)] + [(f"r{i:04d}", 1000 + i, "> Thanks\nWelcome") for i in range(500)]
    linked = link_replies(messages(spark, rows))
    assert linked.count() == 1000
    assert {r["parent_id"] for r in linked.where("message_id like 'r%'").collect()} == {"m0000"}


def test_long_thread_and_empty_table(spark):
    rows = [("m000", 0, "start 0")] + [(f"m{i:03d}", i, f"> start {i - 1}\nstart {i}") for i in range(1, 150)]
    found = conversations(messages(spark, rows)).collect()
    assert [(r["conversation_id"], r["depth"], r["message_id"]) for r in found] == [("m000", i, f"m{i:03d}") for i in range(150)]
    assert conversations(messages(spark, [])).count() == 0
