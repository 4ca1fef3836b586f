"""Operator boundaries on small hand-built rows."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from hazardlake import schemas
from hazardlake.functions import grading
from hazardlake.functions.coords import id_coordinate, placeholder_position, text_to_double, valid_position
from hazardlake.functions.formatting import double_text
from hazardlake.functions.places import place_city, place_country
from hazardlake.functions.times import acquisition_time, epoch_ms_to_text, parse_event_time, timestamp_text
from hazardlake.operators import dedup, events, fire_rows, geocode, sinks
from hazardlake.sources import topics

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s)


def envelope(spark, payloads, start="2024-03-04 00:00:00"):
    base = ts(start)
    data = [(None, p.encode("utf-8") if p is not None else None, "earthquake-events", 0, i,
             base + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, schemas.ENVELOPE)


def test_decode_keeps_broken_records_and_processing_drops_them(spark):
    recs = envelope(spark, ["{oops", '{"magnitude": 3}', '{"id": "a", "time": 1709510400000, "magnitude": "2.5"}',
                            '{"id": "b", "magnitude": NaN, "place": {"x": 1}}', "null", "[1, 2]", ""])
    raw = topics.decode_quakes(recs).orderBy("offset").collect()
    assert len(raw) == 7
    assert raw[0].id is None and raw[1].magnitude == 3.0 and raw[1].id is None
    assert raw[2].time == "1709510400000" and raw[2].magnitude is None and raw[2].event_time is None
    assert math.isnan(raw[3].magnitude) and raw[3].place == '{"x":1}'
    processed = events.require_id(topics.decode_quakes(recs)).select("id").collect()
    assert sorted(r.id for r in processed) == ["a", "b"]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-04 02:09:06", "2024-03-04 02:09:06"), ("2024-3-4 2:9:6", "2024-03-04 02:09:06"),
    ("2024-03-04T02:09:06Z", "2024-03-04 02:09:06"), ("2024-03-04T02:09:06", "2024-03-04 02:09:06"),
    ("2024-13-04 02:09:06", None), ("2024-03-04 24:00:00", None), ("1709510400000", None),
    ("2024-03-04 02:09:06.5", None), (" 2024-03-04 02:09:06", None), (None, None)])
def test_event_time_forms(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("x")).first().x
    assert (got.strftime("%Y-%m-%d %H:%M:%S") if got else None) == expected


def test_epoch_ms_truncates_milliseconds(spark):
    got = spark.range(1).select(epoch_ms_to_text(F.lit(1704067200999)).alias("t")).first().t
    assert got == "2024-01-01 00:00:00"


def test_first_arrival_keeps_earliest_copy_unchanged(spark):
    # made-up revisions of one quake id arriving in several orders
    rows = [("q1", 11.0, ts("2024-03-04 00:02:00"), 0, 5), ("q1", 5.0, ts("2024-03-04 00:01:00"), 1, 9),
            ("q1", 6.0, ts("2024-03-04 00:01:00"), 0, 7), ("q2", 1.0, ts("2024-03-04 00:00:00"), 2, 1),
            ("Q1", 2.0, ts("2024-03-04 00:00:00"), 0, 1)]
    df = spark.createDataFrame(rows, "id string, magnitude double, kafka_timestamp timestamp, partition int, offset long")
    out = {r.id: r.magnitude for r in dedup.first_arrival(df).collect()}
    assert out == {"q1": 6.0, "q2": 1.0, "Q1": 2.0}
    again = dedup.first_arrival(dedup.first_arrival(df))
    assert sorted(again.collect()) == sorted(dedup.first_arrival(df).collect())


def test_lenient_keeps_first_even_if_invalid_strict_takes_first_valid(spark):
    recs = envelope(spark, ['{"id": "k", "time": "2024-03-04 00:00:00", "magnitude": 11, "latitude": 1, "longitude": 2}',
                            '{"id": "k", "time": "2024-03-04 00:00:00", "magnitude": 5, "latitude": 1, "longitude": 2}'])
    lenient = dedup.first_arrival(events.require_id(topics.decode_quakes(recs))).first()
    assert lenient.magnitude == 11.0
    strict = dedup.first_arrival(events.resolve_position(events.require_id(topics.decode_quakes_strict(recs))).where(
        events.quake_is_valid(recs))).first()
    assert strict.magnitude == 5.0


@pytest.mark.parametrize("place,city,country", [
    ("Town, XY", "Town", "XY"), ("A, B, C", "A", "B"), ("Open Sea", "Open Sea", "Unknown"),
    ("A,", "A", ""), (None, None, "Unknown"), ("  padded , Land  ", "padded", "Land")])
def test_place_split(spark, place, city, country):
    r = spark.createDataFrame([(place,)], "p string").select(
        place_city(F.col("p")).alias("c"), place_country(F.col("p")).alias("k")).first()
    assert (r.c, r.k) == (city, country)


@pytest.mark.parametrize("bands,value,label", [
    (grading.QUAKE_BANDS, -1.0, "Low"), (grading.QUAKE_BANDS, 3.99, "Low"), (grading.QUAKE_BANDS, 4.0, "Moderate"),
    (grading.QUAKE_BANDS, 6.0, "High"), (grading.QUAKE_BANDS, 7.0, "Extreme"), (grading.QUAKE_BANDS, None, "Extreme"),
    (grading.QUAKE_BANDS, float("nan"), "Extreme"), (grading.FIRE_BANDS, 4.99, "Low"),
    (grading.FIRE_BANDS, 5.0, "Moderate"), (grading.FIRE_BANDS, 15.0, "High"), (grading.FIRE_BANDS, 50.0, "Extreme")])
def test_severity_bands(spark, bands, value, label):
    got = spark.createDataFrame([(value,)], "v double").select(grading.severity(F.col("v"), bands).alias("s")).first().s
    assert got == label


def test_coordinates_from_id_and_validity(spark):
    df = spark.createDataFrame([("12.5_-7.25_2024-01-01_5",), ("ab12",), ("91.2_0_x",)], "id string")
    got = df.select(id_coordinate(F.col("id"), 0).alias("a"), id_coordinate(F.col("id"), 1).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(12.5, -7.25), (None, None), (91.2, 0.0)]
    pts = spark.createDataFrame([(90.0, 180.0), (-90.0, -180.0), (90.01, 0.0), (None, 0.0), (float("nan"), 0.0)],
                                "lat double, lon double")
    assert [r.v for r in pts.select(valid_position(F.col("lat"), F.col("lon")).alias("v")).collect()] == \
        [True, True, False, False, False]


def test_measure_rules(spark):
    q = spark.createDataFrame([(m,) for m in [0.0, 10.0, -0.1, 10.1, None, float("nan")]], "magnitude double") \
        .withColumns({"latitude": F.lit(0.0), "longitude": F.lit(0.0)})
    assert q.where(events.quake_is_valid(q)).count() == 2
    f = spark.createDataFrame([(v,) for v in [0.0, float("nan"), -1.0, None]], "frp double") \
        .withColumns({"latitude": F.lit(0.0), "longitude": F.lit(0.0)})
    kept = [r.frp for r in f.where(events.fire_is_valid(f)).collect()]
    assert kept[0] == 0.0 and math.isnan(kept[1]) and len(kept) == 2


def test_magnitude_alert_boundary(spark):
    df = spark.createDataFrame([(5.0,), (5.01,), (None,), (float("nan"),)], "magnitude double")
    got = [r.magnitude for r in df.where(F.col("magnitude") > 5.0).collect()]
    assert got[0] == 5.01 and math.isnan(got[1]) and len(got) == 2


@pytest.mark.parametrize("acq_time,expected", [("5", "00:05"), ("930", "09:30"), ("", None), ("2460", None),
                                               ("12345", None), (None, None), ("0000", "00:00")])
def test_acquisition_time(spark, acq_time, expected):
    got = spark.createDataFrame([("2024-1-2", acq_time)], "d string, t string").select(
        acquisition_time(F.col("d"), F.col("t")).alias("x")).first().x
    assert (got.strftime("%H:%M") if got else None) == expected


def test_recency_window_has_no_upper_bound(spark):
    df = spark.createDataFrame([(ts("2024-01-01 08:58:00"),), (ts("2024-01-01 08:59:00"),), (ts("2024-01-01 13:00:00"),)],
                               "acq_ts timestamp")
    kept = fire_rows.recent(df, F.lit(ts("2024-01-01 12:00:00")).cast("timestamp"), minutes=1).collect()
    assert [r.acq_ts.strftime("%H:%M") for r in kept] == ["08:59", "13:00"]


def test_detection_id_and_frp(spark):
    df = spark.createDataFrame([("12.50", "-7.25", "2024-01-01", "5", "3.5"), (None, "1", "d", "t", ""),
                                ("1", "2", "d", "t", "abc"), ("1", "2", "d", "t", " 7 ")], "a string, b string, c string, d string, f string")
    got = df.select(fire_rows.detection_id(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("id"),
                    fire_rows.frp_value(F.col("f")).alias("frp")).collect()
    assert [r.id for r in got] == ["12.50_-7.25_2024-01-01_5", "None_1_d_t", "1_2_d_t", "1_2_d_t"]
    assert [r.frp for r in got] == [3.5, None, None, 7.0]


def _gazetteer(spark, rows):
    return spark.createDataFrame(rows, schemas.GAZETTEER)


def test_geocode_names_and_misses(spark):
    gaz = _gazetteer(spark, [(1, 10.0, 10.0, "", "T", None, "X"), (2, 10.0, 10.0, "C2", None, None, None),
                             (3, -40.0, 179.9, None, None, "V", "")])
    pts = spark.createDataFrame([(10.0, 10.0), (50.0, 50.0), (-40.0, -179.9), (None, 1.0), (95.5, 0.0)],
                                "latitude double, longitude double")
    got = geocode.nearest_place(pts, gaz).orderBy("latitude").collect()
    by = {(r.latitude, r.longitude): r for r in got}
    assert (by[(10.0, 10.0)].geo_place_id, by[(10.0, 10.0)].geo_city, by[(10.0, 10.0)].geo_country) == (1, "T", "X")
    assert by[(50.0, 50.0)].geo_place_id is None and by[(50.0, 50.0)].geo_city == "Unknown"
    assert by[(-40.0, -179.9)].geo_place_id == 3 and by[(-40.0, -179.9)].geo_country == "Unknown"
    assert by[(-40.0, -179.9)].geo_distance_km < 20
    assert by[(95.5, 0.0)].geo_city == "Unknown"


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_geocode_matches_brute_force_near_poles_and_meridian(spark):
    rnd = random.Random(7)
    places = []
    for i in range(400):
        lat = rnd.choice([rnd.uniform(-90, 90), rnd.uniform(85, 90), rnd.uniform(-90, -85)])
        lon = rnd.choice([rnd.uniform(-180, 180), rnd.uniform(179, 180), rnd.uniform(-180, -179)])
        places.append((i, lat, lon, f"c{i}", None, None, "K"))
    gaz = _gazetteer(spark, places)
    pts = []
    for _ in range(300):
        p = rnd.choice(places)
        pts.append((max(-90.0, min(90.0, p[1] + rnd.uniform(-0.6, 0.6))),
                    ((p[2] + rnd.uniform(-0.9, 0.9) + 180) % 360) - 180))
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r.geo_place_id for r in geocode.nearest_place(df, gaz, max_km=50).collect()}
    for lat, lon in pts:
        best = min(((_haversine(lat, lon, p[1], p[2]), p[0]) for p in places), default=None)
        expect = best[1] if best and best[0] <= 50 else None
        assert got[(lat, lon)] == expect, (lat, lon)


def test_fill_location_each_part_independently(spark):
    df = spark.createDataFrame([("Unknown", "X", "T", "Y"), (None, None, "T", "Unknown")],
                               "city string, country string, geo_city string, geo_country string")
    got = [(r.city, r.country) for r in events.fill_location(df).collect()]
    assert got == [("T", "X"), ("T", "Unknown")]


def _loop_cooldown(times, cooldown):
    out, last = [], None
    for t in sorted(times):
        if last is None or t - last >= cooldown:
            out.append(t)
            last = t
    return out


def _alert_rows(spark, times, key=("fire", "Low")):
    base = ts("2024-01-01 00:00:00")
    return spark.createDataFrame([(key[0], key[1], 1.0, "C, K", f"id{i:05d}", base + dt.timedelta(seconds=t))
                                  for i, t in enumerate(times)], "event_type string, severity string, value double, "
                                                                 "location string, id string, time timestamp")


def test_wide_column_cells_and_payload(spark):
    df = spark.createDataFrame([("r1", "x", None)], "id string, a string, b string")
    cells = sinks.wide_column_cells(df, skip=("id",)).collect()
    assert [(c.row_key, c.column, c.value) for c in cells] == [("r1", "info:a", "x")]
    payload = json.loads(sinks.wide_column_payloads(df, "t", skip=("id",)).first().payload)
    row = payload["Row"][0]
    assert row["key"] == "cjE=" and [(c["column"], c["$"]) for c in row["Cell"]] == [("aW5mbzph", "eA==")]


@pytest.mark.parametrize("value", [1e-05, 1e16, 1e23, 0.1 + 0.2, 5.0, -0.0, 123456.789, 1e-4, float("nan"),
                                   float("inf"), 2.5e-7, 9.999999999999999e22])
def test_double_text_is_shortest_round_trip(spark, value):
    got = spark.createDataFrame([(value,)], "v double").select(double_text(F.col("v")).alias("t")).first().t
    assert got == repr(value)


def test_timestamp_text(spark):
    df = spark.createDataFrame([(ts("2024-03-04 01:02:03"),), (ts("2024-03-04 01:02:03.000450"),)], "t timestamp")
    assert [r.x for r in df.select(timestamp_text(F.col("t")).alias("x")).collect()] == \
        ["2024-03-04 01:02:03", "2024-03-04 01:02:03.000450"]


def test_sparse_documents_leave_out_nulls_and_keep_nan(spark):
    df = spark.createDataFrame([("e1", "fire", float("nan"), None, ts("2024-03-04 01:02:03"), dt.datetime.now()),
                                ("e2", "fire", None, None, None, None)],
                               "id string, type string, frp double, city string, time timestamp, processed_time timestamp")
    docs = {r.row_key: r.document for r in sinks.sparse_documents(df).collect()}
    d1 = json.loads(docs["e1"])
    assert math.isnan(d1["frp"]) and "city" not in d1 and d1["time"].startswith("2024-03-04T01:02:03")
    assert "processed_time" not in d1 and "id" not in d1
    assert json.loads(docs["e2"]) == {"type": "fire"}


def test_placeholder_positions_are_repeatable_and_in_range(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(2000)], "id string")
    lat, lon = placeholder_position(F.col("id"))
    a = df.select("id", lat.alias("lat"), lon.alias("lon"))
    rows = a.collect()
    assert rows == a.collect()
    assert all(-90 <= r.lat <= 90 and -180 <= r.lon <= 180 for r in rows)
    assert len({(r.lat, r.lon) for r in rows}) == len(rows)
    assert min(r.lat for r in rows) < -80 and max(r.lat for r in rows) > 80


def test_text_numbers(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("n/a",), ("-14.28731",), ("",), ("1e3",)], "t string")
    assert [r.v for r in df.select(text_to_double(F.col("t")).alias("v")).collect()] == [12.5, None, -14.28731, None, 1000.0]


def test_late_rows_drop_two_batches_after_new_maximum(spark, scratch_dir):
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    from hazardlake.streaming import jobs
    # made-up quake records fed one file per micro-batch, all ids distinct
    batches_of_times = [["01:00"], ["10:00"], ["10:01", "02:00"], ["02:00", "08:00"]]
    folder = f"{scratch_dir}/landing/quake_messages.parquet"
    os.makedirs(folder)
    arrow_schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                              ("partition", pa.int32()), ("offset", pa.int64()),
                              ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    offset = 0
    for i, times in enumerate(batches_of_times):
        rows = []
        for t in times:
            payload = json.dumps({"id": f"q{offset}", "time": f"2024-03-04 {t}:00"}).encode()
            rows.append({"key": None, "value": payload, "topic": "earthquake-events", "partition": 0,
                         "offset": offset, "timestamp": dt.datetime(2024, 3, 4, tzinfo=UTC) + dt.timedelta(minutes=offset),
                         "timestampType": 0})
            offset += 1
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), f"{folder}/batch{i}.parquet")
        time.sleep(1.1)
    timely = jobs.timely(jobs.table_stream(spark, f"{scratch_dir}/landing", "quake_messages", 1))
    jobs.run(timely.writeStream.format("parquet").option("path", f"{scratch_dir}/kept")
             .option("checkpointLocation", f"{scratch_dir}/checkpoint"), "timely")
    kept = spark.read.parquet(f"{scratch_dir}/kept")
    got = sorted(r.time[11:16] for r in kept.collect())
    assert got == ["01:00", "02:00", "10:00", "10:01"]


def test_payload_delivery_counts_written_and_failed(spark):
    from hazardlake.operators import delivery
    df = spark.createDataFrame([(f"r{i}",) for i in range(30)], "id string")
    payloads = delivery.wide_column_requests(df, "t")

    # made-up transport standing in for a REST endpoint: even rows succeed with 200 or 201
    def fake_post(path, payload):
        n = int(path.rsplit("r", 1)[1])
        return (200 if n % 4 == 0 else 201) if n % 2 == 0 else 503
    got = delivery.delivery_counts(delivery.deliver(payloads, fake_post)).first()
    assert (got.written, got.failed) == (15, 15)


def test_published_messages_are_keyless_json_with_nulls(spark):
    from hazardlake.streaming.ingest import message_records
    df = spark.createDataFrame([("q1", None, 2.5)], "id string, place string, magnitude double")
    rec = message_records(df, "earthquake-events").first()
    assert rec.key is None and rec.topic == "earthquake-events"
    assert json.loads(bytes(rec.value).decode()) == {"id": "q1", "place": None, "magnitude": 2.5}


def test_sink_names_route_case_insensitively():
    assert [sinks.sink_kind(n) for n in ["JSON", "Parquet", "hbase_REST", "console", "kafka", None]] == \
        ["json", "parquet", "hbase_rest", "console", "console", "console"]


def test_batch_sinks_round_trip(spark, scratch_dir):
    from hazardlake.sources import collections
    rows = [("e1", ts("2024-03-05 01:02:03.000007"), None, float("nan"), "fire"),
            ("e2", None, "P, Q", 1.0, "earthquake")]
    df = spark.createDataFrame(rows, "id string, time timestamp, place string, frp double, type string")
    sinks.write_json_lines(df, f"{scratch_dir}/json")
    back = sinks.read_json_lines(spark, f"{scratch_dir}/json", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    for line in open(next(p for p in __import__("glob").glob(f"{scratch_dir}/json/*.json"))):
        assert "null" not in line
    sinks.write_archive(df, f"{scratch_dir}/archive")
    arch = sinks.read_archive(spark, f"{scratch_dir}/archive")
    assert {(r.id, r.year, r.month, r.day) for r in arch.collect()} == {("e1", 2024, 3, 5), ("e2", None, None, None)}
    collections.append_collection(df, f"{scratch_dir}/coll")
    collections.append_collection(df, f"{scratch_dir}/coll")
    assert collections.read_collection(spark, f"{scratch_dir}/coll", df.schema).count() == 4


def test_quoted_non_finite_numbers_are_null(spark):
    recs = envelope(spark, ['{"id": "a", "magnitude": "NaN"}', '{"id": "b", "magnitude": NaN}',
                            '{"id": "c", "magnitude": "Infinity", "place": "x \\"magnitude\\": \\"y"}',
                            '{"id": "d", "magnitude": -Infinity}', '{"id": "e", "magnitude": "1.5"}'])
    got = {r.id: r.magnitude for r in topics.decode_quakes(recs).collect()}
    assert got["a"] is None and math.isnan(got["b"]) and got["c"] is None
    assert got["d"] == float("-inf") and got["e"] is None
    fire = spark.createDataFrame(
        [(None, b'{"id": "f", "frp": "NaN", "latitude": "NaN"}', "fire-events", 0, 0, ts("2024-03-04 00:00:00"), 0)],
        schemas.ENVELOPE)
    r = topics.decode_fires(fire).first()
    assert r.frp is None and r.latitude is None


def test_geocoder_shuffle_fallback_equals_broadcast(spark, data_root):
    import os

    from hazardlake.plans import fires as fire_jobs
    from hazardlake.session import read_table
    tables = os.path.join(data_root, "sf0.001")
    gaz = read_table(spark, tables, "gazetteer")
    pts = fire_jobs.detection_positions(read_table(spark, tables, "fire_rows"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = geocode.nearest_place(pts, gaz, broadcast_limit=0)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        a = sorted(map(tuple, shuffled.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    b = sorted(map(tuple, geocode.nearest_place(pts, gaz).collect()), key=repr)
    assert a == b


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_arrival_ignores_input_order_and_partitioning(spark, seed):
    rnd = random.Random(seed)
    base = ts("2024-03-04 00:00:00")
    rows = [(f"id{rnd.randrange(50)}", rnd.random(), base + dt.timedelta(seconds=rnd.randrange(100)),
             rnd.randrange(3), i) for i in range(600)]
    schema = "id string, magnitude double, kafka_timestamp timestamp, partition int, offset long"
    expected = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[4])):
        expected.setdefault(r[0], r[1])
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, schema).repartition(rnd.randrange(1, 9))
    assert {r.id: r.magnitude for r in dedup.first_arrival(df).collect()} == expected
