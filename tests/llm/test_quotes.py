"""Reply links from quotes. All messages are made up for the test."""

from campaignscope.llm.quotes import link_replies


def test_replies(spark):
    rows = [
        (1, "user", "Hello\nWhat is  a ledger?"), (2, "assistant", "> what is a Ledger?\nA book of accounts."),
        (3, "user", ">> What is a ledger?\n> A book of accounts.\n\nThanks"), (4, "user", "Hello\nAnother question"),
        (5, "assistant", "> Hello\n> Another question\nAn answer"), (6, "user", None), (7, "user", ""), (8, "user", "> never said\nlost"),
        (9, "user", " > > What is a ledger?\n> Thanks\r\nBye"), (None, "user", "> Thanks\nx"),
    ]
    found = {r.message_id: r for r in link_replies(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r.reply_to, r.conversation_id, r.depth) for i, r in found.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (4, 4, 1), 6: (None, 6, 0), 7: (None, 7, 0), 8: (None, 8, 0),
        9: (3, 1, 3), None: (None, None, 0),
    }
    assert found[3].text == "Thanks" and found[5].text == "An answer" and found[6].text is None and found[8].text == "lost"
    long = [(i, "user", f"line {i}" + (f"\n> line {i - 1}" if i else "")) for i in range(70)]
    chain = link_replies(spark.createDataFrame(long, "message_id long, role string, text string")).collect()
    assert all((r.conversation_id, r.depth) == (0, r.message_id) for r in chain)
    assert link_replies(spark.createDataFrame([], "message_id long, role string, text string")).collect() == []


def test_a_repeated_line_is_answered_where_it_was_said_last(spark):
    # Made-up mails: the same question opens three conversations, and everybody thanks with the same words.
    mails = [(1, "Is it open?"), (2, "> Is it open?\nYes."), (3, "> Yes.\nThanks."),
             (5001, "Is it open?"), (5002, "> Is it open?\nYes."), (5003, "> Yes.\nThanks."), (5004, "> Thanks.\n> Never said."),
             (9001, "Is it open?"), (9002, ">> Yes.\n> is it  OPEN?\nNo.")]
    rows = link_replies(spark.createDataFrame([(i, "user", t) for i, t in mails], "message_id long, role string, text string")).collect()
    assert {r.message_id: (r.reply_to, r.conversation_id, r.depth) for r in rows} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 5001: (None, 5001, 0), 5002: (5001, 5001, 1), 5003: (5002, 5001, 2),
        5004: (5003, 5001, 3), 9001: (None, 9001, 0), 9002: (9001, 9001, 1)}


def test_a_missing_message_is_bridged_by_deeper_quotes(spark):
    # Made-up mails; "Under the mat." and "Which mat?" were never delivered.
    mails = [(1, "Where is the key?"), (3, ">> Where is the key?\n> Under the mat.\nFound it."), (4, "Something else"),
             (6, ">>>> Where is the key?\n>>> Under the mat.\n>> Found it.\n> Which mat?\nThe red one.")]
    rows = link_replies(spark.createDataFrame([(i, "user", t) for i, t in mails], "message_id long, role string, text string")).collect()
    assert {r.message_id: (r.reply_to, r.conversation_id, r.depth) for r in rows} == {1: (None, 1, 0), 3: (1, 1, 1), 4: (None, 4, 0), 6: (3, 1, 2)}


def test_very_many_marks_and_clashing_columns(spark):
    # Made-up mails; one has a line of 100,000 quote marks.
    rows = [(1, "Where is it?", 7), (2, ">" * 100_000 + "\n> Where is it?\nThere.", 8), (3, "> >" * 30_000 + " There.", 9)]
    messages = spark.createDataFrame(rows, "message_id long, text string, reached int").selectExpr("*", "10 AS depth", "11 AS found")
    found = link_replies(messages)
    assert found.columns == ["message_id", "reached", "found", "text", "reply_to", "conversation_id", "depth"]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 7, 11, "Where is it?", None, 1, 0), (2, 8, 11, "There.", 1, 1, 1), (3, 9, 11, "", 2, 1, 2)]
