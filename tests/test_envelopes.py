from spamsift.sources import envelopes

# Envelope lines below are made up for the test.
LINES = [
    (1, "train", '{"0":{"feature0":"Offer","feature1":"Win cash now","feature2":"spam"},'
                 '"1":{"feature0":"Lunch","feature1":"See you at noon","feature2":"ham"}}'),
    (2, "train", '{"2":{"z":"S","a":"M","k":"spam"},"10":{"z":"T","a":"N","k":"ham"}}'),
    (3, "train", "oops"),
    (4, "test", "[1]"),
    (5, "test", "{}"),
    (6, "test", '{"0":"x","1":{"z":"S","a":"M","k":"ham"}}'),
    (7, "test", '{"0":{"a":"S","b":"M"},"1":{"a":"S","b":null,"c":"ham"},"2":{"a":"S","b":"T","c":"Spam"},'
                '"3":{"a":"S","b":"ham","c":"ham"},"3":{"a":"S","b":"x","c":"ham","d":"e"}}'),
    (8, "test", None),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, stream string, value string")


def test_document_order_and_repeated_keys(spark):
    rows = envelopes.decode(_lines(spark)).orderBy("line_id", "pos").collect()
    two = [(r.record_key, r.fields) for r in rows if r.line_id == 2]
    assert two == [("2", ["S", "M", "spam"]), ("10", ["T", "N", "ham"])]
    seven = [r.record_key for r in rows if r.line_id == 7]
    assert seven == ["0", "1", "2", "3", "3"]


def test_reasons(spark):
    v = envelopes.validate(_lines(spark))
    got = {(r.line_id, r.pos): r.reason for r in envelopes.rejected(v).collect()}
    assert got == {(3, None): "bad_envelope", (4, None): "bad_envelope", (8, None): "bad_envelope",
                   (6, 0): "bad_record", (7, 0): "wrong_width", (7, 1): "null_text",
                   (7, 2): "bad_label", (7, 4): "wrong_width"}
    acc = {(r.line_id, r.pos): (r.feature1, r.feature2) for r in envelopes.accepted(v).collect()}
    assert acc[(7, 3)] == ("ham", "ham")
    assert acc[(1, 0)] == ("Win cash now", "spam")
    assert (5, 0) not in acc and len(acc) == 6


def test_positional_flags(spark):
    rows = envelopes.positional(envelopes.decode(_lines(spark))).where("line_id = 7").orderBy("pos").collect()
    assert [(r.short, r.wide) for r in rows] == [(True, False), (False, False), (False, False),
                                                (False, False), (False, True)]
    assert rows[0].feature2 is None


def test_dedupe_keeps_first_delivery(spark):
    from datetime import datetime
    df = spark.createDataFrame([(1, "train", datetime(2026, 3, 1, 0, 0, 5), "{}"),
                                (1, "train", datetime(2026, 3, 1, 0, 0, 1), "{}"),
                                (2, "test", datetime(2026, 3, 1, 0, 0, 2), None)],
                               "line_id long, stream string, received_at timestamp, value string")
    rows = {r.line_id: r for r in envelopes.dedupe_lines(df).collect()}
    assert rows[1].deliveries == 2 and rows[1].first_received_at == datetime(2026, 3, 1, 0, 0, 1)
    assert rows[2].value is None


# Made-up lines for the strict parser: value, and whether it is one JSON object.
STRICT = [
    ('{"0":{"a":"S","b":"M","c":"ham"}}', True),
    ('  {"0":{"a":"S","b":"M","c":"ham"}}\n', True),
    ('{"0":{"a":"S"}} trailing', False),
    ('{"0":{"a":"S"}}{"1":{"a":"S"}}', False),
    ('{"0":{"a":"S"}},{"1":{"a":"S"}}', False),
    ('{"0":{"a":"S"}}],[{"1":{"a":"S"}}', False),
    ("{'0':{'a':'S'}}", False),
    ('{"0":{"a":NaN}}', False),
    ('{"0":{"a":"S"}', False),
    ('"{}"', False), ("null", False), ("", False), ("7", False),
]


def test_only_whole_strict_objects_are_envelopes(spark):
    lines = spark.createDataFrame([(i, "train", v) for i, (v, _) in enumerate(STRICT)],
                                  "line_id long, stream string, value string")
    bad = {r.line_id: r.value for r in envelopes.rejected(envelopes.validate(lines)).collect() if r.reason == "bad_envelope"}
    assert bad == {i: v for i, (v, good) in enumerate(STRICT) if not good}


def test_string_holding_json_text_is_no_record(spark):
    value = (r'{"0":"{\"a\":\"S\",\"b\":\"M\",\"c\":\"ham\"}","1":{"a":"{x}","b":"say \"{y}\"","c":"ham"},'
             r'"1":"\u007b\"a\":1}","2":{"a":"S","b":"T","b":"ham"},"3":null}')
    lines = spark.createDataFrame([(1, "train", value)], "line_id long, stream string, value string")
    rows = envelopes.decode(lines).orderBy("pos").collect()
    assert [r.record_key for r in rows] == ["0", "1", "1", "2", "3"]
    assert [r.fields for r in rows] == [None, ["{x}", 'say "{y}"', "ham"], None, ["S", "T", "ham"], None]
    kept = {r.pos: r.value for r in envelopes.rejected(envelopes.validate(lines)).collect()}
    assert kept == {0: '{"a":"S","b":"M","c":"ham"}', 2: '{"a":1}', 4: None}


def test_each_line_is_parsed_once(spark, capsys):
    capsys.readouterr()
    envelopes.validate(_lines(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1 and "Union" not in plan


def test_no_text_is_parsed_anew_at_each_use(spark, capsys):
    capsys.readouterr()
    envelopes.validate(_lines(spark)).explain()
    # The whole text, the text with its strings marked, and each member.
    assert capsys.readouterr().out.count("from_json") == 3
