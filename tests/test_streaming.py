"""Streaming jobs on small made-up inputs: late rows, replays and restarts."""

import datetime as dt
import os

from pyspark.sql import types as T

from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.streaming import care_upsert, landing, volume

CARE_COLS = R.SOURCE_COLUMNS[R.TIMELY_CARE]
RAW_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in CARE_COLS],
                           T.StructField("_ingest_ts", T.TimestampType()),
                           T.StructField("_source_file", T.StringType()),
                           T.StructField("_batch_id", T.StringType())])


def _care(spark, rows):
    """Raw care rows made up for the test: (facility, measure, score, landing day)."""
    out = []
    for fid, measure, score, day in rows:
        values = {c: None for c in CARE_COLS}
        values.update(facility_id=fid, measure_id=measure, score=score, state="TX")
        ts = dt.datetime(2024, 1, day)
        out.append((*[values[c] for c in CARE_COLS], ts, f"/landing/{day}.csv", f"b{day:02d}"))
    return spark.createDataFrame(out, RAW_SCHEMA)


def test_late_rows_never_overwrite_newer(spark, workdir):
    hospitals = spark.createDataFrame([("450001", "TX")], "hospital_id string, state string")
    path = f"{workdir}/care"
    care_upsert.apply_batch(_care(spark, [("450001", "OP_18b", "150", 5)]), hospitals, path)
    # A row landed earlier arrives late: it must not replace the newer one.
    care_upsert.apply_batch(_care(spark, [("450001", "OP_18b", "90", 2),
                                          ("450001", "SEP_1", "70", 2)]), hospitals, path)
    newer = _care(spark, [("450001", "SEP_1", "75", 9)])
    care_upsert.apply_batch(newer, hospitals, path)
    care_upsert.apply_batch(newer, hospitals, path)  # a replayed micro-batch changes nothing
    got = {r["measure_id"]: (r["score"], r["state"]) for r in care_upsert.read_care(spark, path).collect()}
    assert got == {"OP_18b": ("150", "TX"), "SEP_1": ("75", "TX")}


def test_volume_flags_follow_landing_order(spark):
    t0 = dt.datetime(2024, 1, 1)
    sizes = spark.createDataFrame(
        [("s", "b2", 110, t0 + dt.timedelta(days=1)), ("s", "b1", 100, t0),
         ("s", "b3", 122, t0 + dt.timedelta(days=2)), ("u", "x", 5, t0)],
        "source string, batch_id string, rows long, first_ts timestamp")
    got = {(r["source"], r["batch_id"]): (r["previous_rows"], r["result"])
           for r in volume.volume_flags(sizes).collect()}
    assert got == {("s", "b1"): (None, "pass"), ("s", "b2"): (100, "pass"),
                   ("s", "b3"): (110, "warn"), ("u", "x"): (None, "pass")}


def test_landing_stream_resumes_exactly_once(spark, workdir):
    cols = ["a", "b"]
    incoming, root, ckpt = f"{workdir}/in", f"{workdir}/raw", f"{workdir}/ckpt"

    def arrive(batch, name, lines):
        folder = f"{incoming}/_batch_id={batch}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}.csv", "w") as fh:
            # Rows made up for the test, with a quoted line break and a doubled quote.
            fh.write("a,b\n" + "".join(lines))

    arrive("b1", "f1", ['1,"x\ny"\n', '2,"say ""hi"""\n'])
    q = landing.start_landing(spark, f"{incoming}/*", cols, root, ckpt)
    q.awaitTermination()
    arrive("b2", "f2", ["3,z\n"])
    q = landing.start_landing(spark, f"{incoming}/*", cols, root, ckpt)
    q.awaitTermination()
    q = landing.start_landing(spark, f"{incoming}/*", cols, root, ckpt)  # nothing new
    q.awaitTermination()
    got = sorted((r["a"], r["b"], r["_batch_id"]) for r in landing.read_landed(spark, root).collect())
    assert got == [("1", "x\ny", "b1"), ("2", 'say "hi"', "b1"), ("3", "z", "b2")]


def test_micro_batch_rewrites_only_touched_buckets(spark, workdir):
    hospitals = spark.createDataFrame([(f"45000{i}", "TX") for i in range(8)],
                                      "hospital_id string, state string")
    path = f"{workdir}/care"
    first = _care(spark, [(f"45000{i}", m, "1", 1) for i in range(8) for m in ("OP_18b", "SEP_1")])
    care_upsert.apply_batch(first, hospitals, path, buckets=8)

    def files():
        out = {}
        for root, _, names in os.walk(path):
            if "_bucket=" in root:
                out[root.rsplit("/", 1)[1]] = sorted(n for n in names if n.endswith(".parquet"))
        return out

    before = files()
    update = _care(spark, [("450003", "SEP_1", "2", 5)])
    touched = update.select(care_upsert.bucket_of(["facility_id", "measure_id"], 8)).first()[0]
    care_upsert.apply_batch(update, hospitals, path, buckets=8)
    after = files()
    assert {b for b in before if before[b] != after.get(b)} == {f"_bucket={touched}"}
    got = {(r["hospital_id"], r["measure_id"]): r["score"] for r in care_upsert.read_care(spark, path).collect()}
    assert len(got) == 16 and got[("450003", "SEP_1")] == "2"
