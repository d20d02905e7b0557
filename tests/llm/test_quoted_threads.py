import random

from pyspark.sql import functions as F

from boxoffice.llm.quoted_threads import link_replies

# Made-up mail for the test.
MAIL = {
    1: "Shall we meet on Friday? The hall is free until noon.",
    2: "Who has the keys?",
    3: "Friday is fine.\n\nOn Monday, Ann wrote:\n> Shall we meet on\n>  Friday? The hall is free until noon.",
    4: "> Who has the keys?\nI do.",
    5: "Noon is too early.\n> Friday is fine.\n>> Shall we meet on Friday?\n> > The hall is free until noon.",
    6: "> THE HALL IS FREE   UNTIL NOON.\nIs it?",
    7: "> Nobody ever wrote this.\nHm.",
    8: "Who has the keys?",
    9: ">Who has the keys?\n\nStill me.\n> Who has the keys?",
    10: None,
    11: "",
    12: "> \n>\n",
}


def threads(spark, mail):
    rows = spark.createDataFrame([(k, k and k * 10, t, "x", 1) for k, t in mail], "id bigint, sent bigint, text string, level string, place int")
    return [tuple(x) for x in link_replies(rows, "id", "sent").orderBy("conversation_id", "position").collect()]


def test_replies_find_the_message_they_quote(spark):
    assert threads(spark, MAIL.items()) == [
        (1, 1, None, 0, "Shall we meet on Friday? The hall is free until noon."),
        (3, 1, 1, 1, "Friday is fine."),
        (5, 1, 3, 2, "Noon is too early."),
        (6, 1, 1, 3, "Is it?"),
        (2, 2, None, 0, "Who has the keys?"),
        (4, 2, 2, 1, "I do."),
        (7, 7, None, 0, "Hm."),
        (8, 8, None, 0, "Who has the keys?"),
        (9, 8, 8, 1, "Still me."),
        (10, 10, None, 0, None),
        (11, 11, None, 0, ""),
        (12, 12, None, 0, ""),
    ]


def test_repeated_rows_and_no_rows(spark):
    assert threads(spark, []) == []
    assert [x[:4] for x in threads(spark, [(1, "Hello there."), (1, "Hello there."), (None, "Lost.")])].count((1, 1, None, 0)) == 2


def test_exact_quotes_find_their_message_among_interleaved_conversations(spark):
    """Made-up mail from few sentences, so that most messages share some of them."""
    r = random.Random(4)
    common = ["Thanks.", "Please send me the full report before the end of this week.", "Yes.", "No.", "See you there!", "Why not today?"]
    mail, want = [], {}
    for i in range(400):
        own = " ".join(r.choices(common, k=r.randrange(1, 5))) + r.choice(["", f" It is {r.randrange(40)}."])
        parent = r.choice(mail[-30:])[2] if mail and r.random() < 0.8 else None
        want[i] = max((j for j, _, text in mail if text == parent), default=None)
        mail.append((i, own + ("" if parent is None else "\n> " + parent.replace(". ", ".\n> ").upper()), own))
    rows = spark.createDataFrame([(i, text) for i, text, _ in mail], "id bigint, text string").withColumn("sent", F.col("id"))
    assert {x.id: x.parent_id for x in link_replies(rows, "id", "sent").collect()} == want
    part = [(0, "Yes. The door is blue. We paint on Monday."), (1, "The door is blue. It is late."), (2, "We paint on Monday."),
            (3, "> The door is blue. We paint on Monday.\nGood.")]
    rows = spark.createDataFrame(part, "id bigint, text string").withColumn("sent", F.col("id"))
    assert {x.id: x.parent_id for x in link_replies(rows, "id", "sent").collect()}[3] == 0
