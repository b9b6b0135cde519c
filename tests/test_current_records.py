import datetime as dt
import random

from pyspark.sql import functions as F

from wellcast.sources.tables import PRODUCTION, read_table
from wellcast.streaming.current_records import CURRENT_PRODUCTION_SQL, current_records, follow_publications, merge_parts, rejected_records

from tests.helpers import assert_same_rows, duck

SCHEMA = "idpozo string, anio int, mes int, fechaingreso date, fecha_data date, rectificado string, prod_pet double"


def test_any_order_batch_size_and_restart_give_the_same_table(spark, tmp_path):
    """Made-up records: revisions, exact copies, missing values and rows without a well or month."""
    rng = random.Random(4)
    day = lambda: rng.choice([None, *(dt.date(2024, m, 1) for m in range(1, 5))])
    rows = [
        (rng.choice(["A", "a", "A ", "", "  ", None]), rng.choice([2023, 2024, None]), rng.choice([1, 12, 13, None]),
         day(), day(), rng.choice(["SI", "NO", None]), rng.choice([None, -1.0, 2.0, 3.0]))
        for _ in range(400)
    ]
    rows += rows[:50]
    low = lambda r: tuple((x is not None, x) if x is not None else (False, 0) for x in r[3:])
    wanted = {}
    for r in rows:
        if r[1] is not None and r[2] in (1, 12) and (r[0] or "").strip(" "):
            best, n = wanted.get(r[:3], (r, 0))
            wanted[r[:3]] = (max(best, r, key=lambda x: [(a, str(b) if isinstance(b, str) else b) for a, b in low(x)]), n + 1)
    expected = sorted((*best, n) for best, n in wanted.values())
    for seed, files in ((1, 1), (2, 7)):
        rng.shuffle(rows)
        base = f"{tmp_path}/{seed}"
        df = spark.createDataFrame(rows, SCHEMA).repartition(files)
        half = F.spark_partition_id() % 2
        for k in range(2):
            df.where(half == k).write.mode("append").parquet(f"{base}/landing")
            follow_publications(spark, f"{base}/landing", df.schema, f"{base}/table", f"{base}/checkpoint", max_files_per_trigger=2)
        found = sorted(map(tuple, current_records(spark, f"{base}/table").collect()))
        assert found == expected
        merge_parts(spark, f"{base}/table")
        assert sorted(map(tuple, current_records(spark, f"{base}/table").collect())) == expected
        assert rejected_records(spark, f"{base}/table").count() == len(rows) - sum(r[-1] for r in expected)


def test_a_repeated_batch_counts_once(spark, tmp_path):
    from wellcast.streaming.current_records import _store_batch

    store = _store_batch(f"{tmp_path}/t", "s")
    batch = spark.createDataFrame([("A", 2024, 1, None, None, None, 1.0)], SCHEMA)
    for number in (0, 0, 1):
        store(batch, number)
    assert current_records(spark, f"{tmp_path}/t").first().filas == 2


def test_matches_sql(spark, small_folder, tmp_path):
    records = read_table(spark, small_folder, PRODUCTION)
    records.write.parquet(f"{tmp_path}/landing")
    follow_publications(spark, f"{tmp_path}/landing", records.schema, f"{tmp_path}/t", f"{tmp_path}/c")
    found = current_records(spark, f"{tmp_path}/t").collect()
    assert_same_rows(found, duck(small_folder).execute(CURRENT_PRODUCTION_SQL).fetchall())
