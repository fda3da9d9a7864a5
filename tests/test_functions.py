import json
import unicodedata
from collections import Counter
from datetime import datetime
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, make_page, rows
from ticketlake import schemas
from ticketlake.audits.ingestion import schema_drift
from ticketlake.functions import clock, coerce, json_text, text
from ticketlake.plans.lists import SupporterFormat, parse_supporter_entries


def evaluate(spark, expression, values, data_type="string") -> list:
    """Load the values into a column named ``apoio`` and return the expression's result for each row."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in create_df(
            spark, f"apoio {data_type}", [(value,) for value in values]
        )
        .select(column)
        .collect()
    ]


def assert_evaluates_to(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_integers_are_parsed_exactly_without_rounding(spark):
    valid_cases = {
        "3": 3,
        " -3 ": -3,
        "+3.000": 3,
        "1e3": 1000,
        "990e-1": 99,
        "007": 7,
        "0e99999999": 0,
        ".5E1": 5,
    }
    boundary_cases = {
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    invalid_inputs = [
        "3.5",
        "3." + "0" * 40 + "1",
        "1e-30",
        "1e19",
        "1e-999999999",
        "",
        " ",
        "NaN",
        "3\n",
        "\t3",
        "0x1",
        "٣",
        None,
    ]
    assert_evaluates_to(
        spark,
        coerce.whole_number("apoio"),
        valid_cases | boundary_cases | dict.fromkeys(invalid_inputs),
    )


@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}(\.[05]{1,3})?(e-?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=60,
    )
)
def test_integer_parsing_matches_exact_arithmetic(spark, numeric_strings):
    exact_values = [Fraction(number) for number in numeric_strings]
    expected = [
        int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        for value in exact_values
    ]
    assert evaluate(spark, coerce.whole_number("apoio"), numeric_strings) == expected


def test_timestamp_parsing_preserves_wall_clock_time(spark):
    local_time = datetime(2024, 3, 10, 23, 30)
    valid_cases = {
        "2024-03-10T23:30:00-03:00": local_time,
        "2024-03-10 23:30:00.987Z": local_time,
        "2024-03-10": datetime(2024, 3, 10),
        "2018-11-04T00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid_inputs = [
        "",
        "x",
        "2023-02-29",
        "2024-03-10T24:00:00",
        "2024-03-10T23:30",
        "2024-3-1",
        "0000-01-01",
        "10/03/2024",
        None,
    ]
    assert_evaluates_to(
        spark, coerce.wall_clock("apoio"), valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_evaluates_to(
        spark,
        coerce.wall_clock("apoio", "dd/MM/yyyy"),
        {"10/03/2024": datetime(2024, 3, 10), "x": None, **valid_cases},
    )


def test_doubles_are_formatted_without_scientific_notation(spark):
    cases = {
        4.0: "4",
        4.5: "4.5",
        -0.0: "0",
        1e21: "1" + "0" * 21,
        1e-7: "0.0000001",
        float("inf"): None,
        None: None,
    }
    assert_evaluates_to(spark, coerce.format_plain_decimal("apoio"), cases, "double")


def test_hour_truncation_uses_wall_clock_time(spark):
    cases = {
        datetime(2018, 11, 4, 0, 59, 59, 999999): datetime(2018, 11, 4),
        datetime(1900, 1, 1, 5, 1): datetime(1900, 1, 1, 5),
    }
    assert_evaluates_to(
        spark, clock.floor_time(F.col("apoio"), clock.HOUR), cases, "timestamp_ntz"
    )


def test_parses_supporter_lists_in_json_and_legacy_formats(spark):
    # The malformed lists are synthetic test data.
    cases = {
        """[{'pessoa': {'id': 7, 'nome': "D'Avila"}, 'flag': True}]""": [
            (7, "D'Avila")
        ],
        r"[{'pessoa': {'id': '7', 'nome': 'a\'b: True, None'}}, None]": [
            (7, "a'b: True, None"),
            (None, None),
        ],
        r'[{"pessoa":{"id":7.5,"nome":"José"}},{"Pessoa":{"id":1}}]': [
            (None, "José"),
            (None, None),
        ],
        r'[1,"{\"pessoa\":{\"id\":1}}",{"pessoa":2},{"pessoa":{"id":3}}]': [
            (None, None)
        ]
        * 3
        + [(3, None)],
        " [ ] ": [],
        **dict.fromkeys(
            [
                "",
                "null",
                '{"pessoa":{"id":1}}',
                '[{"pessoa":{"id":1}}',
                "[] x",
                "[],[]",
                "[NaN]",
                None,
            ]
        ),
    }
    assert_evaluates_to(spark, parse_supporter_entries(), cases)


def test_parsing_rejects_injection_into_json_envelope(spark):
    # Synthetic lists, deliberately malformed for this test.
    suffixes = [
        '],"x":[1',
        ',"x":1',
        '},"x":{"y":1',
        '},"content":{"y":[]',
        "}} junk",
        '],"sealed":true} junk',
    ]
    payloads = ['[{"pessoa":{"id":5,"nome":"a"}}]' + suffix for suffix in suffixes]
    assert_evaluates_to(
        spark, json_text.is_json_array("apoio"), dict.fromkeys(payloads, False)
    )
    for expression in (parse_supporter_entries(), json_text.legacy_to_json("apoio")):
        assert_evaluates_to(spark, expression, dict.fromkeys(payloads))


def test_legacy_to_json_preserves_numeric_literals_and_rejects_invalid_ones(spark):
    numbers = "12345678901234567890.5,4.50,-0,1E+3,-2e-400,7"
    cases = {f"[{numbers}, '1.50', {{'a': 0.10 }}]": f'[{numbers},"1.50",{{"a":0.10}}]'}
    invalid_inputs = ["[01.5]", "[1.]", "[+1.5]", "[1.5.5]", "[{'a': 1, 1.5: 2}]"]
    assert_evaluates_to(
        spark, json_text.legacy_to_json("apoio"), cases | dict.fromkeys(invalid_inputs)
    )


def test_literal_repair_reproduces_naive_string_replacement_errors(spark):
    cases = {
        "[{'pessoa': {'id': 7, 'nome': 'a: True'}, 'flag': False}]": [(7, "a: true")],
        """[{'pessoa': {'id': 7, 'nome': "D'Avila"}}]""": None,
        "[{'pessoa': {'id': 7, 'nome': None}}]": None,
    }
    assert_evaluates_to(
        spark, parse_supporter_entries(SupporterFormat(literal_repair=True)), cases
    )


_SPECIAL_FRAGMENTS = ["'", '"', "\\", "\\uD83D", "True", ": None", "é", "😀", "\n", "]"]
_EDGE_CASE_STRINGS = st.lists(st.sampled_from(_SPECIAL_FRAGMENTS), max_size=4).map(
    "".join
)
_NESTED_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | _EDGE_CASE_STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_EDGE_CASE_STRINGS, children, max_size=3),
    max_leaves=6,
)


@given(
    st.lists(st.lists(_NESTED_VALUES, min_size=2, max_size=4), min_size=15, max_size=20)
)
def test_legacy_to_json_matches_json_dumps(spark, lists):
    expected = [
        json.dumps(items, ensure_ascii=False, separators=(",", ":")) for items in lists
    ]
    assert (
        evaluate(spark, json_text.legacy_to_json("apoio"), map(repr, lists)) == expected
    )


def test_legacy_to_json_converts_long_input_without_truncation(spark):
    items = [{"nome": "a'b\\" * 20_000}, *[{"id": i} for i in range(20_000)], True]
    assert (
        json.loads(evaluate(spark, json_text.legacy_to_json("apoio"), [repr(items)])[0])
        == items
    )


def test_leaf_paths_are_extracted_at_any_depth(spark):
    cases = {
        '{"a":{"b":{"c":{"d":null}}},"e":[{"f":1}],"g":{},"A":1}': [
            ("a_b_c_d", True),
            ("e", False),
            ("A", False),
        ],
        r'{"title":"{\"a\":1}","braces":"{}"}': [("title", False), ("braces", False)],
        '{"a_b":1,"a":{"b":null}}': [("a_b", True)],
        '{"id":1,"title":"{","by":{"id":2}}': [
            ("id", False),
            ("title", False),
            ("by_id", False),
        ],
        '{"title":"{}","extra":{}}': [("title", False)],
        "5": None,
    }
    assert_evaluates_to(spark, json_text.leaf_paths("apoio"), cases)


_JSON_LIKE_STRINGS = st.lists(
    st.sampled_from(["{", "}", '"', ":", "\\", '{"a":1}', " ", "a"]), max_size=3
).map("".join)
_RECORDS = st.recursive(
    st.none() | st.floats(allow_nan=False, allow_infinity=False) | _JSON_LIKE_STRINGS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_JSON_LIKE_STRINGS, children, max_size=4),
    max_leaves=8,
)


@given(
    st.lists(
        st.dictionaries(_JSON_LIKE_STRINGS, _RECORDS, min_size=1, max_size=4),
        min_size=25,
        max_size=30,
    )
)
def test_schema_drift_matches_recursive_traversal_of_records(spark, records):
    def iter_leaves(value, path: tuple):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_leaves(child, (*path, key))
        elif path:
            yield "_".join(path), value

    records = [*records, '{"in":"a string"}', 5, None]
    leaves = [leaf for record in records for leaf in iter_leaves(record, ())]
    path_counts = Counter(path for path, _ in leaves)
    null_counts = Counter(path for path, value in leaves if value is None)
    drift_df = schema_drift(create_df(spark, schemas.PAGES, [make_page(1, 0, records)]))
    expected = sorted(
        (path, count, null_counts[path]) for path, count in path_counts.items()
    )
    assert rows(drift_df, "field_path", "n_records", "n_null") == expected


def test_case_and_accent_folding_matches_unicode_decomposition(spark):
    samples = [
        "AÇÃO ",
        "José",
        "Łódź",
        "Ǻ",
        "İstanbul",
        "Ёж",
        "Việt",
        "ﬁ²",
        "😀",
        "",
        "plain",
        "김민수\n가 힣😀",
    ]
    unaccented = [
        "".join(
            c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)
        )
        for s in samples
    ]
    assert evaluate(spark, text.fold_case_and_accents("apoio"), samples) == [
        sample.lower() for sample in unaccented
    ]
    assert_evaluates_to(
        spark,
        text.words("apoio"),
        {"Impressão, nº 2-B": ["impressao", "n", "2", "b"], None: []},
    )
