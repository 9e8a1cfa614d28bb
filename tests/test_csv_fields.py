import csv
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabular_insights.functions import csv_fields, with_csv_fields


def expected_fields(line: str) -> list[str]:
    """A character-by-character reading of the field rules, for comparison."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return []
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf, closed = [], False
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    closed = True
                    break
                buf.append(line[i])
                i += 1
            if closed:
                while i < n and line[i] != ",":
                    buf.append(line[i])
                    i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i < n and line[i] == ",":
            i += 1
            continue
        return fields


def parse_all(spark, lines):
    """Parse with both forms of the parser and check they agree."""
    df = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    one = {r.id: r.items for r in df.select("id", csv_fields(F.col("line")).alias("items")).collect()}
    staged = {r.id: r.items for r in with_csv_fields(df, "line", "items").collect()}
    assert one == staged
    return staged


# Made-up basket lines: CRLF ending, a wider row, a blank line, quoted comma, empty fields,
# doubled quotes.
EDGE_LINES = ["a,b\r", "c ,d,e,a", "", '"x,y",z', "a,,a,", '"q ""r""",s']
EDGE_BASKETS = [["a", "b"], ["c ", "d", "e", "a"], [], ["x,y", "z"], ["a", "", "a", ""], ['q "r"', "s"]]


def test_edge_fixture(spark):
    got = parse_all(spark, EDGE_LINES)
    assert [got[i] for i in range(len(EDGE_LINES))] == EDGE_BASKETS


def test_quote_corner_cases(spark):
    # Made-up malformed and borderline lines, with the fields the rules give.
    cases = {
        '"a"b"c,d': ['ab"c', "d"],
        '"a"",b': ['a",b'],
        '"abc': ["abc"],
        'a"b,c': ['a"b', "c"],
        '"a"""': ['a"'],
        "\r": [],
        '"': [""],
        '""': [""],
        '","': [","],
        "a,": ["a", ""],
        '"x,': ["x,"],
        "a\r\r": ["a\r"],
        '"a"\r\r': ["a\r"],
        '"",a': ["", "a"],
        '"a",,b': ["a", "", "b"],
        '"a",': ["a", ""],
        '"x,"': ["x,"],
        "crème,crème": ["crème", "crème"],
    }
    got = parse_all(spark, list(cases))
    for i, (line, expected) in enumerate(cases.items()):
        assert got[i] == expected, line


def test_null_line_stays_null(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(csv_fields(F.col("line")).alias("i")).first().i is None


def test_long_line(spark):
    line = ",".join(f'"item {i}, with comma"' if i % 3 == 0 else f"item {i}" for i in range(400))
    got = parse_all(spark, [line])[0]
    assert got == expected_fields(line)
    assert len(got) == 400


def test_random_lines_match_the_rules_and_csv_module(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ' ', '"', '"', ',', ',', 'é', '\r', '\\', "'"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    got = parse_all(spark, lines)
    for i, line in enumerate(lines):
        expected = expected_fields(line)
        assert got[i] == expected, repr(line)
        body = line[:-1] if line.endswith("\r") else line
        if body and "\r" not in body:
            assert next(csv.reader([body])) == expected, repr(line)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_characters=',"\r\n'), max_size=6), min_size=1, max_size=8))
def test_unquoted_lines_split_at_every_comma(spark, fields):
    line = ",".join(fields)
    got = parse_all(spark, [line])[0]
    assert got == ([] if line == "" else line.split(","))
