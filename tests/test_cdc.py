"""Change data capture: hand-checked cases, a brute-force model, order independence, streaming apply."""

import random

import pytest

from stratum import datasets
from stratum.operators.cdc import ChangeSpec, scd1, scd2
from stratum.sources.tables import TableStore
from stratum.streaming.cdc import ChangeApplier

SCHEMA = ("customer_id bigint, name string, country string, email string, operation string, sequence bigint, "
          "source_file string")

# Customers made up for the test.
CHANGES = [
    (31, "Wim Aarden", "NL", "wim@example.org", "INSERT", 20),
    (31, "Wim Aarden", "LU", "wim@example.org", "UPDATE", 90),
    (31, "Wim Aarden", "CH", "wim@example.org", "UPDATE", 40),   # late: lower sequence after 90
    (32, "Sanna Ek", "SE", None, "INSERT", 5),
    (32, "Sanna Ek", "SE", None, "DELETE", 6),
    (32, "Sanna Falk", "SE", None, "UPDATE", 5),                 # old update after the delete
    (33, "Teo Marin", None, None, "delete", 2),                  # lower-case delete is an upsert
    (33, "Teo Marin", "HR", "teo@example.org", None, 3),         # NULL operation is an upsert
    (34, "Uma Reis", "PT", "u1@example.org", "UPDATE", 7),
    (34, "Uma Reis", "PT", "u2@example.org", "UPDATE", 7),       # same sequence: greatest image wins
    (35, "Vic Horn", "DK", "vic@example.org", "INSERT", 1),
    (35, "Vic Horn", "DK", "vic@example.org", "UPDATE", 4),
    (35, None, None, None, "DELETE", 4),                         # same sequence with a delete: delete wins
    (35, "Vic Horn", "IS", "vic@example.org", "INSERT", 11),     # comes back after a delete
    (None, "Nobody", "XX", None, "INSERT", 1),                   # missing key
    (36, "Xia Long", "MT", None, "INSERT", None),                # missing sequence
    (37, "Yann Roux", "CH", "yann@example.org", "UPDATE", 14),   # update of an unknown key inserts it
    (37, "Yann Roux", "CH", "yann@example.org", "UPDATE", 14),   # repeated line
]
EVENTS = [(*change, "customers.json") for change in CHANGES]


def brute_force(events):
    """Straightforward model of the CDC rules."""
    pairs = {}
    for cid, name, country, email, op, seq, _ in events:
        if cid is None or seq is None:
            continue
        is_del = op == "DELETE"
        image = (name, country, email)
        cur = pairs.get((cid, seq))
        if cur is None:
            pairs[(cid, seq)] = (is_del, image)
        else:
            key = lambda im: tuple((v is not None, v or "") for v in im)
            best = image if key(image) > key(cur[1]) else cur[1]
            pairs[(cid, seq)] = (cur[0] or is_del, best)
    by_key = {}
    for (cid, seq), v in pairs.items():
        by_key.setdefault(cid, []).append((seq, v))
    current, history = set(), set()
    for cid, evs in by_key.items():
        evs.sort()
        last_seq, (last_del, last_img) = evs[-1]
        if not last_del:
            current.add((cid, *last_img))
        for i, (seq, (is_del, img)) in enumerate(evs):
            if not is_del:
                nxt = evs[i + 1][0] if i + 1 < len(evs) else None
                history.add((cid, *img, seq, nxt))
    return current, history


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_matches_brute_force(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    current, history = brute_force(EVENTS)
    assert as_set(scd1(df)) == current
    assert as_set(scd2(df)) == history


def test_hand_checked_cases(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    current = {row.customer_id: row for row in scd1(df).collect()}
    assert set(current) == {31, 33, 34, 35, 37}          # 32 stays deleted
    assert (current[31].country, current[33].country, current[35].country) == ("LU", "HR", "IS")
    assert current[34].email == "u2@example.org"
    versions = sorted((row.customer_id, row.valid_from, row.valid_to) for row in scd2(df).collect() if row.customer_id in (31, 35))
    assert versions == [(31, 20, 40), (31, 40, 90), (31, 90, None), (35, 1, 4), (35, 11, None)]


def test_long_history_spans_buckets(spark):
    # One customer with many versions crossing several sequence buckets.
    rows = [(42, f"n{i}", "C" + str(i % 3), None, "UPDATE", i, "f") for i in range(1, 40)]
    rows += [(42, None, None, None, "DELETE", 17, "f"), (43, "x", "Y", None, "INSERT", 5, "f")]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = ChangeSpec(sequence_bucket=4)
    current, history = brute_force(rows)
    assert as_set(scd2(df, spec)) == history
    assert as_set(scd1(df, spec)) == current


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_arrival_order_and_replays_do_not_matter(spark, seed):
    rng = random.Random(seed)
    shuffled = EVENTS[:] + rng.sample(EVENTS, 5)   # replays of some events
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    current, history = brute_force(EVENTS)
    assert as_set(scd1(df)) == current
    assert as_set(scd2(df)) == history


def test_targets_survive_other_settings_and_replays(spark, tmp_path):
    """Batches applied by sessions with different shuffle settings, one of them twice."""
    order = EVENTS[:]
    random.Random(5).shuffle(order)
    chunks = [order[:6], order[6:13], order[13:], order[2:9]]
    for i, partitions in enumerate((4, 6, 3, 7, 5)):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(partitions))
        applier = ChangeApplier(session, TableStore(session, str(tmp_path), "cdc_test"))
        batch = i if i < 4 else 1
        applier(session.createDataFrame(chunks[batch], SCHEMA), batch)
        assert i != 1 or applier.merge(least=0)      # later batches, one of them late, add to a stored history
    current, history = brute_force(EVENTS)
    applier.publish()
    assert as_set(spark.table("cdc_test.customers_scd1")) == current == as_set(applier.read_current())
    assert as_set(spark.table("cdc_test.customers_scd2")) == history
    rejected = spark.table("cdc_test.cdc_rejected_events").collect()
    expected = [row for i in range(4) for row in chunks[i] if row[0] is None or row[5] is None]
    assert sorted(row.reason for row in rejected) == sorted("missing_key" if row[0] is None else "missing_sequence" for row in expected)


def test_few_changes_leave_a_long_history_alone(spark, tmp_path):
    """Events made up for the test; customer 1 has a third of them."""
    session = spark.newSession()
    for name, value in {"spark.sql.shuffle.partitions": "6", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                        "spark.sql.autoBroadcastJoinThreshold": "-1"}.items():      # as if the tables were large
        session.conf.set(name, value)
    store = TableStore(session, str(tmp_path), "long_history")
    applier = ChangeApplier(session, store, ChangeSpec(sequence_bucket=50))
    past = [(1 if i % 3 == 0 else i, f"n{i}", "PT", None, "DELETE" if i % 11 == 0 else "UPDATE", 2 * i, "f") for i in range(1, 3000)]
    applier(session.createDataFrame(past, SCHEMA), 0)
    assert applier.merge(least=0)
    stored = session.read.parquet(store.sources("customers_history")[0][0])
    assert stored.where("customer_id = 1").select("_metadata.file_path").distinct().count() > 1
    news = [(1 if i % 2 else 7 * i, None, "NO", f"e{i}", "UPDATE" if i % 5 else "DELETE", 301 * i, "g") for i in range(1, 21)]
    before = store.version_details("customers_history"), set(store.files.names(store.path("customers_change_log")))
    applier(session.createDataFrame(news, SCHEMA), 1)
    assert not applier.merge(least=0) and store.version_details("customers_history") == before[0]
    assert set(store.files.names(store.path("customers_change_log"))) - before[1] == {"_part=1"}
    current, history = brute_force(past + news)
    assert as_set(applier.read_current()) == current and as_set(applier.read_history()) == history
    assert applier.merge(share=0, least=0)
    assert as_set(applier.read_current()) == current and as_set(applier.read_history()) == history


def test_replays_are_compared_with_customers_worked_out_once(spark, tmp_path):
    # Made-up change events for the test.
    spark.createDataFrame(
        [(1, "Ada", "PL", "ada@example.com", "UPSERT", 1), (1, "Ada", "NO", "ada@example.com", "UPSERT", 3), (2, "Bo", "IE", None, "UPSERT", 2),
         (2, None, None, None, "DELETE", 4)], "customer_id bigint, name string, country string, email string, operation string, sequence bigint"
    ).selectExpr("*", "'batch_00001/a.json' AS source_file", "timestamp_seconds(sequence) AS landed_at").write.parquet(f"{tmp_path}/customer_cdc_feed.parquet")
    found = datasets.cdc_stream_replay(spark, str(tmp_path), batches=1)
    assert not [path for path in found.inputFiles() if "customer_cdc_feed" in path]
    assert {(row.target, row.rows, row.identical) for row in found.collect()} == {("customers_scd1", 1, True), ("customers_scd2", 3, True)}
