"""The day-partitioned store and CSV files: replacement, pruning, round trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from custos.operators.standardize import standardize
from custos.schema import RAW_HEADERS, STORED_COLUMNS
from custos.sources.csv_files import (
    check_headers,
    export_csv,
    exported_files,
    list_files,
    read_export,
    read_raw_csv,
)
from custos.sources.store import read_day, read_store, table_exists, write_days
from plans import plan_text
from rows import DAY1, DAY2, raw_frame, raw_row


def stored(spark, rows):
    return standardize(raw_frame(spark, rows)).select(*STORED_COLUMNS)


def test_first_write_reads_back(spark, scratch):
    df = stored(spark, [raw_row(review_id=str(i)) for i in range(9)])
    write_days(df, f"{scratch}/t")
    assert Counter(map(tuple, read_store(spark, f"{scratch}/t").collect())) == Counter(map(tuple, df.collect()))


def test_other_days_stay_and_same_day_is_replaced(spark, scratch):
    root = f"{scratch}/t"
    write_days(stored(spark, [raw_row(review_id="old", received=DAY1)]), root)
    write_days(stored(spark, [raw_row(review_id=str(i), received=DAY2) for i in range(9)]), root)
    assert read_store(spark, root).count() == 10
    write_days(stored(spark, [raw_row(review_id="last", received=DAY2)]), root)
    days = Counter(r["ingestion_date"] for r in read_store(spark, root).collect())
    assert days == Counter({DAY1.date(): 1, DAY2.date(): 1})


def test_empty_batch_changes_nothing(spark, scratch):
    root = f"{scratch}/t"
    write_days(stored(spark, [raw_row()]), root)
    write_days(stored(spark, [raw_row()]).where(F.lit(False)), root)
    assert read_store(spark, root).count() == 1


def test_rewrite_is_idempotent(spark, scratch):
    root = f"{scratch}/t"
    df = stored(spark, [raw_row(review_id=str(i)) for i in range(5)])
    write_days(df, root)
    first = Counter(map(tuple, read_store(spark, root).collect()))
    write_days(df, root)
    assert Counter(map(tuple, read_store(spark, root).collect())) == first


def test_null_day_fails_the_write(spark, scratch):
    df = stored(spark, [raw_row()]).withColumn("ingestion_date", F.lit(None).cast("date"))
    with pytest.raises(Exception):
        write_days(df, f"{scratch}/t")
    assert not table_exists(spark, f"{scratch}/t/ingestion_date=__HIVE_DEFAULT_PARTITION__")


def test_day_read_prunes_other_partitions(spark, scratch):
    root = f"{scratch}/t"
    write_days(stored(spark, [raw_row(received=DAY1), raw_row(received=DAY2)]), root)
    day = read_day(spark, root, DAY2.date())
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan_text(day)
    assert [r["ingestion_date"] for r in day.collect()] == [DAY2.date()]
    assert read_day(spark, root, dt.date(2000, 1, 1)).count() == 0


# Values made up for the test: quotes, separators, line breaks, padding, emoji.
ODD_TEXT = ['say "hi", then go', "line one\nline two", "crlf\r\nend", "  padded  ", "", None, "🙂 ünï"]


def test_csv_export_round_trip_is_exact(spark, scratch):
    rows = [raw_row(review_id=f"r{i}", content=t, title=t, name=t) for i, t in enumerate(ODD_TEXT)]
    df = stored(spark, rows)
    export_csv(df, f"{scratch}/out", single_file=True)
    assert len(exported_files(spark, f"{scratch}/out")) == 1
    back = read_export(spark, f"{scratch}/out")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_csv_export_in_parts_round_trip(spark, scratch):
    rows = [raw_row(review_id=f"r{i}", content=t) for i, t in enumerate(ODD_TEXT * 3)]
    df = stored(spark, rows).repartition(3)
    export_csv(df, f"{scratch}/out", single_file=False)
    files = exported_files(spark, f"{scratch}/out")
    assert len(files) >= 2
    for f in files:
        with open(f.removeprefix("file:"), encoding="utf-8") as handle:
            assert handle.readline().startswith("review_id,reviewer_name")
    back = read_export(spark, f"{scratch}/out")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_empty_export_has_a_header(spark, scratch):
    df = stored(spark, [raw_row()]).where(F.lit(False))
    export_csv(df, f"{scratch}/out")
    (only,) = exported_files(spark, f"{scratch}/out")
    with open(only.removeprefix("file:"), encoding="utf-8") as handle:
        assert handle.read().strip() == ",".join(STORED_COLUMNS)


def test_export_inside_table_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        export_csv(stored(spark, [raw_row()]), f"{scratch}/t/export", table_root=f"{scratch}/t")


def test_header_check_rejects_swapped_and_short_headers(spark, scratch):
    base = f"{scratch}/files"
    os.makedirs(base, exist_ok=True)
    good = "Review Id,Reviewer Name,Review Title,Review Rating,Review Content,Review IP Address,Business Id,Business Name,Reviewer Id,Email Address,Reviewer Country,Review Date"
    swapped = good.replace("Review Title", "X").replace("Review Content", "Review Title").replace("X", "Review Content")
    short = good.rsplit(",", 1)[0]
    data = 'r1,Ana,"Nice, really",5,"said ""wow""",10.0.0.1,b1,Shop,u1,a@example.com,Norway,2024-01-01\n'
    paths = {}
    for name, header in (("good", good), ("swapped", swapped), ("short", short), ("lower", good.lower())):
        with open(f"{base}/{name}.csv", "w", encoding="utf-8") as handle:
            handle.write(header + "\n" + data)
        paths[name] = f"{base}/{name}.csv"
    verdict = check_headers(spark, list(paths.values()))
    assert [verdict[paths[n]] for n in ("good", "swapped", "short", "lower")] == [True, False, False, False]
    rows = read_raw_csv(spark, [paths["good"]]).collect()
    assert rows[0]["review_title"] == "Nice, really" and rows[0]["review_content"] == 'said "wow"'
    assert len(list_files(spark, base)) == 4


def test_headers_of_all_files_are_read_by_one_job(spark, tmp_path):
    good = ",".join(RAW_HEADERS)
    for k in range(6):
        os.makedirs(f"{tmp_path}/in/batch_id={k}")
        with open(f"{tmp_path}/in/batch_id={k}/a b.csv", "w", encoding="utf-8") as handle:
            handle.write(["", good, f"{good}\nr1", f"x\n{good}", f"{good},x", f"{good}\n{'y' * 99}"][k])
    paths = [f"{'file://' if k % 2 else ''}{tmp_path}/in/batch_id={k}/a b.csv" for k in range(6)]
    spark.sparkContext.setJobGroup(str(tmp_path), "headers")
    verdict = check_headers(spark, paths)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [verdict[p] for p in paths] == [False, True, True, False, False, True]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))) <= 2
    assert check_headers(spark, []) == {}


def test_exports_never_touch_the_table_folder(spark, scratch):
    from custos.sources.store import is_inside

    assert is_inside("/d/x/../table/out", "/d/table") and is_inside("/d//table/out", "/d/table")
    assert not is_inside("/d/tables", "/d/table")
    with pytest.raises(ValueError):
        export_csv(spark.range(1), f"{scratch}/all", table_root=f"{scratch}/all/table", replace=True)
