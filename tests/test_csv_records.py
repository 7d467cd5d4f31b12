"""Comma-separated deliveries: broken records are set aside, the rest is read as Parquet would be."""

from airlens.operators import quality
from airlens.plans import quality as plans
from airlens.sources import csv_records, storage


def test_records_go_to_exactly_one_table(spark, tmp_path):
    # Made-up records; the broken ones lack a field or have one too many.
    whole = ['1,"a, ""b""\nc",x', "2,,", '3,"",""', '"4",é,"5,6"']
    broken = [("5,x", 2, "too_few"), ('6,"a,b\n"",c"', 2, "too_few"), ('7,x,y,"?"', 4, "too_many"), ("8", 1, "too_few"), ('9,,,,"a,b"', 5, "too_many")]
    records = [*whole, *(raw for raw, _, _ in broken), broken[0][0]]
    (tmp_path / "delivery.csv").write_text("\n".join(["n,First Name,last", *records]) + "\n")
    target = storage.new_run_folder(spark, "test-records")
    csv_records.store_records(spark, f"{tmp_path}/delivery.csv", target)
    kept = csv_records.whole_records(spark, target)
    assert kept.columns == ["n", "First Name", "last"]
    assert sorted(map(tuple, kept.collect()), key=str) == [("1", 'a, "b"\nc', "x"), ("2", None, None), ("3", "", ""), ("4", "é", "5,6")]
    found = sorted(map(tuple, csv_records.broken_records(spark, target).collect()))
    assert found == sorted([*broken, broken[0]])
    (tmp_path / "empty.csv").write_text("n,last\n")
    csv_records.store_records(spark, f"{tmp_path}/empty.csv", f"{target}-empty")
    assert csv_records.whole_records(spark, f"{target}-empty").columns == ["n", "last"]
    assert csv_records.broken_records(spark, f"{target}-empty").count() == 0


def test_numeric_columns_are_the_same_for_csv_and_parquet(spark, small):
    delivery = storage.new_run_folder(spark, "test-delivery")
    stored = spark.read.parquet(f"{small}/aqi_readings.parquet")
    storage.write_csv(stored, f"{delivery}/aqi_readings.csv")
    got, want = plans.numeric_columns(spark, delivery), quality.numeric_columns(stored)
    assert sorted(got.collect()) == sorted(want.collect())


def test_large_files_are_split_unless_records_go_on_over_several_lines(spark, tmp_path):
    # Made-up records, with both kinds of line ends.
    head, tail = ['n,town', '1,"a, ""b"""', '2,', '3,""', '4', '5,x,y', ''], ['6," c "']
    for name, end, more, split in (("plain", "\n", [], True), ("windows", "\r\n", [], True), ("break", "\n", ['7,"a\nb"'], False),
                                   ("return", "\n", ['7,"a\rb"'], False), ("stray", "\n", ['7,a" ,"b\nc"'], False), ("blank", "\n", [" "], False)):
        path = tmp_path / f"{name}.csv"
        path.write_bytes(end.join([*head, *more, *tail, ""]).encode())
        assert storage.csv_reading(spark, str(path))["multiLine"] is not split, name
        if split:
            found = []
            for options in (storage.CSV_READ, storage.csv_reading(spark, str(path))):
                read = spark.read.options(**options).schema("n string, town string, text string").option("columnNameOfCorruptRecord", "text")
                found.append(sorted(map(tuple, read.csv(str(path)).collect()), key=str))
            assert found[0] == found[1] and len(found[0]) == 6, name


def test_a_large_file_of_plain_records_is_read_by_several_tasks(spark, tmp_path):
    # Made-up records in one file.
    (tmp_path / "delivery.csv").write_text("n,town\n" + "".join(f'{i},"town, {i}"\n' for i in range(300_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        target = storage.new_run_folder(spark, "test-split")
        csv_records.store_records(spark, f"{tmp_path}/delivery.csv", target)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = csv_records.whole_records(spark, target)
    assert stored.distinct().count() == 300_000
    assert len(stored.inputFiles()) > 1
