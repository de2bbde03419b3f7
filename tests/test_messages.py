"""Validation of raw speed messages.  All messages here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from jamcast.functions.keyed import parse_keyed
from jamcast.functions.messages import is_plain, parse_message, plain_fields, read_message, reject_reason, speed_value
from jamcast.operators import readings as rd
from tests.helpers import topic_rows

CASES = [
    # (value, expected reason, expected monitor, expected speed)
    ('{"monitor_id":"0005","speed":"045"}', None, "0005", 45),
    ('{"speed":"007","monitor_id":"0005"}', None, "0005", 7),
    ('{"monitor_id":"0005","speed":45}', None, "0005", 45),
    ('{"monitor_id":"0005","speed":"045","lane":2,"note":"Stau 渋滞"}', None, "0005", 45),
    ('{ "monitor_id" : "0005",\n  "speed" : "052" }', None, "0005", 52),
    ('{"monitor_id":" 0005 ","speed":"045"}', None, " 0005 ", 45),
    ('{"monitor_id":"5","speed":"0"}', None, "5", 0),
    ('{"monitor_id":"0005","speed":"2147483647"}', None, "0005", 2147483647),
    ('{"monitor_id":"0007","speed":"1","monitor_id":"0005"}', None, "0005", 1),
    ("", "not_json", None, None),
    ('{"monitor_id":"0005","spe', "not_json", None, None),
    ('[{"monitor_id":"0005","speed":"045"}]', "not_json", None, None),
    ("not json at all", "not_json", None, None),
    ("{'monitor_id':'0005','speed':'045'}", "not_json", None, None),
    ("null", "not_json", None, None),
    ('{"monitor_id":"0005","speed":"045"} trailing', "not_json", None, None),
    ('{"speed":"045"}', "missing_monitor_id", None, None),
    ('{"monitor_id":null,"speed":"045"}', "missing_monitor_id", None, None),
    ('{"monitor_id":"","speed":"045"}', "missing_monitor_id", None, None),
    ('{"monitor_id":5,"speed":"045"}', "missing_monitor_id", None, None),
    ('{"monitor_id":"0005"}', "missing_speed", None, None),
    ('{"monitor_id":"0005","speed":null}', "missing_speed", None, None),
    ('{"monitor_id":"0005","speed":"7.5"}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":" 7"}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":"-3"}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":-3}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":45.0}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":"2147483648"}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":2147483648}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":"fast"}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":"０４５"}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":""}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":true}', "bad_speed", None, None),
    ('{"monitor_id":"0005","speed":{"v":45}}', "bad_speed", None, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    raw = topic_rows(spark, [(0, i, "2026-03-02 10:00:00", v) for i, (v, *_) in enumerate(CASES)])
    return {r["msg_offset"]: r for r in rd.classify_records(raw, keep_value="all").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason_and_values(classified, i):
    value, reason, monitor, speed = CASES[i]
    row = classified[i]
    assert row["reason"] == reason, value
    if reason is None:
        assert row["monitor_id"] == monitor
        assert row["speed"] == speed


def test_redelivered_copies_count_once_and_resends_count_again(spark):
    msg = '{"monitor_id":"0005","speed":"050"}'
    raw = topic_rows(
        spark,
        [
            (1, 10, "2026-03-02 10:00:01", msg),
            (1, 10, "2026-03-02 10:00:01", msg),  # redelivered copy
            (1, 11, "2026-03-02 10:00:01", msg),  # producer resend: a new record
        ],
    )
    got = rd.readings(raw).collect()
    assert sorted(r["msg_offset"] for r in got) == [10, 11]


def test_readings_and_rejects_partition_the_records(spark):
    raw = topic_rows(spark, [(0, i, "2026-03-02 10:00:00", v) for i, (v, *_) in enumerate(CASES)])
    recs = rd.classify_records(raw)
    valid = {r["msg_offset"] for r in rd.valid_readings(recs).collect()}
    rejected = {r["msg_offset"] for r in rd.rejected_records(recs).collect()}
    assert not valid & rejected
    assert valid | rejected == set(range(len(CASES)))


def test_decode_reports_members_as_text(spark):
    raw = topic_rows(
        spark,
        [
            (0, 0, "2026-03-02 10:00:00", '{"monitor_id":"0005","speed":45.0}'),
            (0, 1, "2026-03-02 10:00:00", '{"monitor_id":"0005","speed":true}'),
            (0, 2, "2026-03-02 10:00:00", '{"monitor_id":7,"speed":"-3"}'),
            (0, 3, "2026-03-02 10:00:00", "[1,2]"),
        ],
    )
    got = {r["msg_offset"]: r for r in rd.decode_records(raw).collect()}
    assert (got[0]["is_object"], got[0]["monitor_id"], got[0]["speed_text"]) == (True, "0005", "45.0")
    assert got[1]["speed_text"] is None
    assert (got[2]["monitor_id"], got[2]["speed_text"]) == (None, "-3")
    assert (got[3]["is_object"], got[3]["monitor_id"], got[3]["speed_text"]) == (False, None, None)


def test_canonical_messages_round_trip(spark):
    raw = topic_rows(
        spark,
        [
            (0, 0, "2026-03-02 10:00:00", '{"speed":7,"monitor_id":"0005"}'),
            (0, 1, "2026-03-02 10:00:30", '{"monitor_id":" 12 ","speed":"1234"}'),
        ],
    )
    encoded = rd.encode_readings(rd.readings(raw))
    values = sorted(r["value"] for r in encoded.collect())
    assert values == ['{"monitor_id":" 12 ","speed":"1234"}', '{"monitor_id":"0005","speed":"007"}']
    again = encoded.select("ts", "value").withColumn("topic_partition", encoded["ts"].cast("int") * 0)
    from pyspark.sql import functions as F

    republished = again.withColumn("msg_offset", F.monotonically_increasing_id()).withColumn(
        "msg_key", F.lit(None).cast("string")
    )
    back = {(r["monitor_id"], r["speed"]) for r in rd.readings(republished).collect()}
    assert back == {("0005", 7), (" 12 ", 1234)}


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('{"monitor_id":"5","speed":"045"}', None),
        ('{"monitor_id":"5","speed":"045","n":{"a":"}"}}\n', None),
        ('{"monitor_id":"5","speed":45,"note":"} {"}', None),
        ('{"monitor_id":"5","speed":"045"}{"x":1}', "not_json"),
        ('{"monitor_id":"5","speed":"045"} junk}', "not_json"),
        ('{"monitor_id":"5","speed":45},{"x":1}', "not_json"),
        ('{"monitor_id":"5","speed":45}],[{"x":1}', "not_json"),
        ('{"monitor_id":"5","speed":45},"m":{"x":1}', "not_json"),
        ('{"monitor_id":"5","speed":"045\\n"}', "bad_speed"),
    ],
)
def test_the_whole_text_is_one_object(spark, text, reason):
    rows = spark.createDataFrame([(text,)], "value string")
    assert rows.select(reject_reason(parse_message("value"))).first()[0] == reason


def test_keyed_rows_are_read_to_their_last_character(spark):
    rows = [("20260302_ab\n", "0930", "1_2"), ("20260302_a\nb", "0930", "1_2"), ("20260302_a", "0930\n", "1_2")]
    rows = spark.createDataFrame([*rows, ("20260302_a", "0930", "40_1\n")], "k string, f string, v string")
    found = [(r[0]["reason"], r[0]["monitor_id"]) for r in rows.select(parse_keyed("k", "f", "v")).collect()]
    assert found == [(None, "ab\n"), (None, "a\nb"), ("bad_field", None), ("bad_value", None)]


def test_most_messages_are_read_without_a_json_parse_and_the_same(spark):
    """Each text is invented for this test; ``plain`` says whether the two patterns alone read it."""
    texts = [
        ('{"monitor_id":"0005","speed":"045"}', True),
        ('{"speed":45,"monitor_id":"a} {/"}', True),
        ('{ "monitor_id" : "a",\n "speed" : "1" }', False),
        ('{"monitor_id":"a","speed":0}', True),
        ('{"monitor_id":"a","speed":045}', False),
        ('{"monitor_id":"a","speed":"45}', False),
        ('{"monitor_id":"a","speed":45"}', False),
        ('{"monitor_id":"a","speed":"1","speed":"2"}', False),
        ('{"monitor_id":"a","monitor_id":"b","speed":"1"}', False),
        ('{"monitor_id":"a\\u0041","speed":"1"}', False),
        ('{"monitor_id":"a\tb","speed":"1"}', False),
        ('{"monitor_id":"","speed":"1"}', False),
        ('{"monitor_id":"a","speed":"1"} {}', False),
        ('{"monitor_id":"a","speed":"1"', False),
        ("", False),
        (None, False),
    ]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, value string, plain boolean")
    monitor_id, speed = plain_fields("value")
    msg = parse_message("value")
    read = rows.select(
        "plain",
        F.coalesce((monitor_id != "") & (speed != ""), F.lit(False)).alias("matches"),
        read_message("value", monitor_id, speed).alias("read"),
        F.struct(msg["monitor_id"], speed_value(msg["speed_text"]), reject_reason(msg)).alias("parsed"),
    ).collect()
    assert [r.matches for r in read] == [r.plain for r in read]
    assert [tuple(r.read) for r in read] == [tuple(r.parsed) for r in read]


def test_plain_messages_are_valid_readings_whatever_their_id_holds(spark):
    """The texts are made up for this test."""
    texts = ['{"monitor_id":"a,b}","speed":7}', '{"speed":"007","monitor_id":"speed:9,"}', '{"monitor_id":"a"}', "broken", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, value string")
    read = rows.select(is_plain("value").alias("plain"), read_message("value", *plain_fields("value")).alias("m")).collect()
    assert [r.plain for r in read] == [True, True, False, False, False]
    assert [tuple(r.m) for r in read[:2]] == [("a,b}", 7, None), ("speed:9,", 7, None)]
    assert all(r.m.reason for r in read[2:])
