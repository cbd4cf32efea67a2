"""Recurring lines: which go, which stay."""

import random

from starforge.llm.line_templates import drop_recurring_lines


def test_recurring_templates_go_and_prose_and_copies_stay(spark):
    rng = random.Random(1)
    notice = "This notice was sent to {} by the office of records and holds until further word of it"
    rows, prose = [], {}
    for i in range(40):
        own = [" ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(9)) for _ in range(3)]
        prose[i] = own
        name = rng.choice(["Ann", "Bob", "Cleo", "Dan"]) + chr(97 + i % 26)
        rows.append((i, "\n".join([own[0], f"Page {i} of 99", own[1], "", notice.format(name), own[2]]), "x"))
    copy = [f"copied line {chr(97 + k)} here" for k in range(5)]
    rows += [(100 + i, "\n".join(copy), "y") for i in range(30)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string")).collect()}
    assert len(got) == len(rows)
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0
    for i in range(1, 40):
        assert got[i].text.split("\n") == [prose[i][0], prose[i][1], "", prose[i][2]]
        assert (got[i].n_lines, got[i].n_dropped) == (6, 2)
    assert all(got[100 + i].text == "\n".join(copy) for i in range(30))


def test_fixed_blocks_and_lines_of_few_documents_go(spark):
    header, notice = "Office of records\nAll rights reserved\nNot for resale", "Sent by the office"
    texts = [f"{header}\nfirst {w}\n\n{notice}\n\nlast {w}" for w in ("ann", "bob", "cleo")]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got[0] == texts[0]
    assert [got[1], got[2]] == ["first bob\n\n\nlast bob", "first cleo\n\n\nlast cleo"]


def test_rows_of_numbers_stay_unless_they_are_the_same(spark):
    tables = [f"{i} {i * 7} {i * 11}\n2021-03-{i + 10}\nParis,{i},{i * 3}\n| {i} | {i + 1} |\nMay {i} {i + 5}\n1 2 3\nPage {i}" for i in range(10)]
    long = [" ".join(["total", *(str(i * 50 + k) for k in range(15))]) for i in range(10)]
    docs = spark.createDataFrame([(i, f"{t}\n{x}") for i, (t, x) in enumerate(zip(tables, long))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got[0] == f"{tables[0]}\n{long[0]}"
    for i in range(1, 10):
        assert got[i] == f"{tables[i]}\n{long[i]}".replace(f"\n1 2 3\nPage {i}", "")


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (2, "\n\n"), (None, "a"), (3, "a\n"), (3, "a\n"), (4, "a " * 90_000)]
    rows += [(5 + i, f"u{chr(97 + i)}\nall the same\nv{chr(97 + i)}\n") for i in range(26)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = drop_recurring_lines(docs).collect()
    assert len(out) == len(rows)
    assert [(r.text, r.n_lines) for r in out if r.doc_id == 1] in ([(None, 0), ("", 0)], [("", 0), (None, 0)])
    assert [r.n_lines for r in out if r.doc_id == 3] == [1, 1]
    assert sum("all the same" in (r.text or "") for r in out) == 1
    assert drop_recurring_lines(docs.limit(0)).count() == 0
