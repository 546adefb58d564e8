"""Personal data against plain regular expressions. All names and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest

from churnwatch.llm import private


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(sum(divmod(d, 10)) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m[0])) <= 19
             and luhn(re.sub(r"\D", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m[0])) <= 15),
}


def plain_spans(text: str) -> list[tuple]:
    found = [(m.start(), place, m.end(), kind) for place, (kind, (pattern, test))
             in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if test(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans(spark, texts: list) -> list[list]:
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    found = private.find_private(docs, keep=["doc_id"]).orderBy("doc_id").collect()
    return [[tuple(s) for s in r["spans"]] for r in found]


def test_base_kinds_equal_plain_patterns(spark):
    draw = random.Random(8)
    pieces = ["a.b", "@", "x-1", ".", "c_d", " ", "+", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.0.0.1", "+49 (30) 1234-567", "é", "😀",
              "\n", "9", "00", "-", "(", ")", "me@mail.example.org", "5500005555555559"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(2000)]
    got = [[s[:3] for s in row if s[0] in PLAIN] for row in spans(spark, texts)]
    assert got == [plain_spans(t) for t in texts]


@pytest.mark.parametrize("text, kinds", [
    ("account DE89 3704 0044 0532 0130 00 IS OPEN", ["iban"]),
    ("account DE88 3704 0044 0532 0130 00", []),
    ("born on 1980-02-03 in a small town", ["birth_date"]),
    ("the report of 1980-02-03", []),
    ("her SSN is 123-45-6789", ["social_security"]),
    ("part 123-45-6789", []),
])
def test_checksums_and_context_decide_on_other_kinds(text, kinds):
    found = [s for kind in private.KINDS if kind.name not in PLAIN for s in kind.spans(text)]
    assert [s[0] for s in found] == kinds


def test_words_nearby_change_the_score():
    def score(text):
        return [s[3] for kind in private.KINDS if kind.name == "card" for s in kind.spans(text)]
    number = "4111 1111 1111 1111"
    assert score(f"order {number}") < score(number) < score(f"credit card {number}")
    assert score(f"credit card {'.' * 60} {number}") == score(number)


def test_odd_texts(spark):
    long = ["a" * 300_000, "1" * 300_000, "256." * 100_000, "a@" * 100_000, "+1" + " " * 300_000,
            "DE12" + "A1" * 100_000, "0" * 5000 + ".1.1.1"]
    found = spans(spark, [None, "", *long])
    assert found[:-1] == [[]] * (len(found) - 1)
    assert [s[:3] for s in found[-1]] == [("ip", 0, 5006)]
    assert spans(spark, []) == []


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(None, "me@mail.example.org", {"a": 1})] * 2,
                                 "`an id` long, text string, `x.y` map<string,int>")
    found = private.find_private(docs)
    assert found.columns == ["an id", "text", "x.y", "spans"]
    assert [r["x.y"] for r in found.collect()] == [{"a": 1}] * 2
