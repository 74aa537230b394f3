"""Personal data against plain regular expressions, and disclosure on a small corpus. All data is made up."""

import random
import re

from lakeload.llm.personal_data import KINDS, personal_spans, sanitised

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def real(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def by_hand(text):
    return [
        (kind, m.start(), m.end())
        for kind, form in FORMS.items()
        for m in re.finditer(form, text or "")
        if real(kind, m[0])
    ]


def found(rows):
    return {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.spans] for r in rows}


def test_entities_equal_plain_patterns(spark):
    draw = random.Random(9)
    pieces = [*"a.@-+_1 0(é한\n", "x@y.z", "a@b.c_d@e.f", "10.0.0.1", "256.1.1.1", "007.1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4.5.6.7.8"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(3000)]
    texts += [None, "", "a" * 200_000, "1" * 50_000, "1 " * 50_000, "a@" * 20_000, "x@y.z " * 300]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    spans = found(personal_spans(rows).collect())
    assert len(spans) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in spans[i] if s[0] != "term"] == by_hand(text), text[:200]


def test_a_word_that_only_goes_with_one_address_is_removed_too(spark):
    filler = ["river", "stone", "cloud", "table", "green", "paper"]
    draw = random.Random(2)
    texts = [" ".join(draw.choices(filler, k=30)) for _ in range(200)]
    for i in range(5):
        words = draw.choices(filler, k=8)
        texts.append(" ".join([*words[:4], "write Zanderpole at z.p@mail.example now", *words[4:], "end."]))
    # The same passage again and again is no evidence.
    texts += ["green river Quillfeather paper q.f@mail.example stone cloud"] * 6
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = {r.doc_id: r.text for r in sanitised(rows).collect()}
    assert len(clean) == len(texts) and clean[0] == texts[0]
    assert "<term> at <email>" in clean[201] and "Zanderpole" not in clean[201] and "river" in " ".join(clean.values())
    assert clean[len(texts) - 1] == "green river Quillfeather paper <email> stone cloud"


def test_copies_do_not_hide_a_name_and_a_shared_line_tells_one(spark):
    draw = random.Random(5)
    filler = ["river", "stone", "cloud", "table", "green", "paper"]
    texts = [" ".join(draw.choices(filler, k=30)) for _ in range(300)]
    # Made-up names and addresses.
    named = [f"{' '.join(draw.choices(filler, k=8))} write Zanderpole at z.p@mail.example now {w}" for w in filler]
    signed = [f"{t} regards from Quillfeather via q.f@mail.example to all of you" for t in texts[:40]]
    texts += named + named[:1] * 500 + signed
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = " ".join(r.text for r in sanitised(rows).collect())
    assert "Zanderpole" not in clean and "Quillfeather" not in clean and "river" in clean


def test_a_disclosing_name_is_removed_wherever_it_stands(spark):
    draw = random.Random(6)
    filler = ["river", "stone", "cloud", "table", "green", "paper"]
    texts = [" ".join(draw.choices(filler, k=30)) for _ in range(300)]
    # Made-up names and addresses; the names stand first, last, or far from the address.
    texts += [f"Li {' '.join(draw.choices(filler, k=40))} ask한l.i@mail.example {t} Zoë" for t in texts[:12]]
    texts += ["green LI, river", "stone Zoë; Zoëlle Lin li@li.example Li"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitised(rows).collect()}
    assert all(clean[i].startswith("<term> ") and clean[i].endswith(" <term>") for i in range(300, 312))
    assert clean[312] == "green <term>, river" and clean[313] == "stone <term>; Zoëlle Lin <email> <term>"
    assert all(clean[i] == texts[i] for i in range(300))


def test_nulls_and_repeated_rows_stay(spark):
    rows = spark.createDataFrame([(None, None), (1, "a@b.c"), (1, "a@b.c"), (1, "x 10.1.1.1")], "doc_id long, text string")
    assert sorted(map(str, (r.text for r in sanitised(rows).collect()))) == ["<email>", "<email>", "None", "x <ip>"]
    assert sanitised(rows.limit(0)).count() == 0
