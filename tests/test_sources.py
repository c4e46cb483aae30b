"""Tests for readers and writers. The malformed files in these tests are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staymart.jobs import cleaning, loading
from staymart.plans import climate, rental_files
from staymart.schemas import INPUT_SCHEMAS
from staymart.session import settings
from staymart.sources import flat_files, scratch
from staymart.sources.csv_records import read_records, with_header
from staymart.sources.flat_files import read_csv, store_csv, write_csv, write_json
from staymart.sources.raw_files import FOLDERS
from staymart.sources.tables import write_table
from staymart.sources.workbooks import read_cells
from tests import helpers
from tests.awkward_data import NAMES
from tests.helpers import assert_same_rows, make_df, rows, workbook

CLIMATE_HEADER = "Country,Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def make_single_file_df(spark, content: str, file_name: str = "a_b_c.csv"):
    return make_df(
        spark, "listing_files", [{"file_name": file_name, "content": content}]
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        ("a,b\n1,2\n3\n4,5,\n", [["1", "2"], ["3"], ["4", "5", ""]]),
        (
            'a,b\r\n\r\n"x\r\n\n""y"",",\\\r\n\n \n,',
            [['x\r\n\n"y",', "\\"], [" "], ["", ""]],
        ),
        ('a,b\n12" pizza,x\ry\n9" plate,""', [['12" pizza', "x\ry"], ['9" plate', ""]]),
        ('\N{BYTE ORDER MARK}"a",b\n1,2', [["1", "2"]]),
        ('\na,b\n"never closed,1\n2,3', [['"never closed', "1"], ["2", "3"]]),
        ("a,b", []),
    ],
)
@pytest.mark.parametrize("large_file_bytes", [0, 1_000])
def test_parses_csv_records_and_fields(spark, content, expected, large_file_bytes):
    files = with_header(make_single_file_df(spark, content))
    result = read_records(files, large_file_bytes=large_file_bytes).select(
        "record_no", "fields"
    )
    assert files.first().header == ["a", "b"]
    assert_same_rows(result.collect(), enumerate(expected, 1))


def test_large_file_is_split_across_partitions_and_preserves_record_numbers(spark):
    records = [f'\N{BYTE ORDER MARK}{n},"a\n""{n}",b\r' for n in range(1, 20_000)]
    files = with_header(make_single_file_df(spark, "\r\n".join(["x,y,z", *records])))
    df = read_records(files, large_file_bytes=1_000).withColumn(
        "task", F.spark_partition_id()
    )
    record_nos, texts, partition_ids = zip(
        *sorted(rows(df.select("record_no", "record", "task")))
    )
    assert list(zip(record_nos, texts)) == list(enumerate(records, 1))
    assert len(set(partition_ids)) >= 4


def test_long_fields_are_not_truncated(spark):
    name = 'say "hi",\n' * 100_000
    content = 'listing_id,listing_name\n1,"' + name.replace('"', '""') + '"\n'
    assert (
        rental_files.clean_listings(make_single_file_df(spark, content))
        .first()
        .listing_name
        == name
    )


def test_empty_file_has_no_columns_or_records(spark):
    files = with_header(make_single_file_df(spark, ""))
    assert files.first().header == []
    assert read_records(files).isEmpty()


@pytest.mark.parametrize("content", ["listing_id\n", "listing_id\n1\n"])
def test_file_name_without_country_and_city_raises(spark, content):
    with pytest.raises(Exception, match="no country and city in the file name a_b.csv"):
        rental_files.clean_listings(
            make_single_file_df(spark, content, "a_b.csv")
        ).collect()
    assert rental_files.clean_listings(
        make_single_file_df(spark, content, "notes.txt")
    ).isEmpty()


def test_custom_separator_allows_underscores_in_country_and_city(spark):
    files = make_single_file_df(
        spark, "listing_id\n1\n", "sel_varun.da_nor.listings.csv"
    )
    listing = rental_files.clean_listings(files, separator=".").first()
    assert (listing.country, listing.city) == ("sel_varun", "da_nor")


@pytest.mark.parametrize(
    "content, problem",
    [
        (CLIMATE_HEADER.removesuffix(",Dec"), "lacks the columns Dec"),
        (
            CLIMATE_HEADER.replace("Country", "Land") + "\nx",
            "lacks the columns Country",
        ),
        (
            CLIMATE_HEADER + "\n" + "," * 13,
            "record 1 of b/tempMax.csv has too many fields",
        ),
    ],
)
def test_malformed_climate_file_raises(spark, content, problem):
    files = make_df(
        spark, "climate_files", [{"file_path": "b/tempMax.csv", "content": content}]
    )
    with pytest.raises(Exception, match=problem):
        climate.clean_weather(climate.parse_file_readings(files))


def test_parses_workbook_string_types_and_implicit_cell_positions(spark):
    shared_strings = (
        "<r><t>Tra</t></r><r><t>vel </t></r><rPh><t>reading aid</t></rPh>",
        "<t/>",
    )
    sheet = """
        <row><c><v>2019.0</v></c><c t="s"><v>1</v></c></row>
        <row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>12</v></c><c t="b"><v>1</v></c></row>
        <row r="9"><c r="A9" t="s"><v>1</v></c><c r="B9"/><c r="AB9"><v>1E-2</v></c>
            <c t="inlineStr"><is><t>a&amp;_x000D__x005F_x0041_</t></is></c></row>"""
    content = workbook({"Other": [[1], [2]], "Wanted": sheet}, shared_strings)
    files = make_df(
        spark, "tourism_workbooks", [{"file_name": "f", "content": content}]
    )
    assert rows(
        read_cells(files, ["Wanted", "Absent"], 0).drop("file_name", "sheet")
    ) == [
        (2, 0, "2019", "Travel ", None),
        (2, 1, "Unnamed: 1", "12", None),
        (2, 2, "Unnamed: 2", "TRUE", None),
        (9, 27, "Unnamed: 27", None, 0.01),
        (9, 28, "Unnamed: 28", "a&\r_x0041_", None),
    ]


def test_corrupt_workbook_error_includes_file_name(spark):
    files = make_df(
        spark, "tourism_workbooks", [{"file_name": "torn.xlsx", "content": b"PK"}]
    )
    with pytest.raises(Exception, match="torn.xlsx is no readable workbook"):
        read_cells(files, ["Any"], 0).collect()


def test_loose_and_packed_inputs_match_except_for_hidden_files(
    spark, awkward_dir, tmp_path
):
    loose_dir = str(tmp_path / "loose")
    visible_files = {table: [] for table in FOLDERS}
    for table, (folder, _) in FOLDERS.items():
        for file in helpers.read_records(awkward_dir, table):
            name = file.get("file_name") or file["file_path"]
            content = file["content"]
            path = Path(loose_dir, folder, str(file.get("release_id", "")), name)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
            if not name.startswith("_"):
                visible_files[table].append(file)
    packed_dir = helpers.write_tables(tmp_path / "packed", **visible_files)
    for job in (cleaning.clean_monthly, cleaning.clean_weather, cleaning.clean_tourism):
        assert_same_rows(
            job(spark, loose_dir).collect(), job(spark, packed_dir).collect()
        )


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        *NAMES,
        "\r",
        "a\rb",
        "\0",
        '\\"',
        "\N{BYTE ORDER MARK}x",
        " ",
        "NULL",
        "\0null\0",
    ]
    df = spark.createDataFrame(
        zip(values, reversed(values)), "first string, last string"
    )
    assert_same_rows(store_csv(df, str(tmp_path / "out")).collect(), df.collect())


def test_read_csv_matches_columns_by_name_and_enforces_types(spark, tmp_path):
    path = tmp_path / "in.csv"
    schema = INPUT_SCHEMAS["listings_data"]
    path.write_bytes(
        b"guests,a.note,listing_id\r\n2.0,x,1234567890123456789\r\nN/A,None,7\r\n"
    )
    expected = [(2, "x", 1234567890123456789), (None, None, 7)]
    assert rows(read_csv(spark, str(path), schema)) == expected
    path.write_text("listing_id\npending\n")
    with pytest.raises(Exception, match="listing_id is no bigint: pending"):
        read_csv(spark, str(path), schema).collect()


def test_infers_narrowest_type_for_undeclared_columns(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        "id,a.rate,flag,code,blank\n1234567890123456789,1,TRUE,007,\n2,2.5,NA,7b,NA\n"
    )
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert rows(df) == [
        (1234567890123456789, 1, True, "007", None),
        (2, 2.5, None, "7b", None),
    ]
    (tmp_path / "other.csv").write_text("ID,`id`\nx,3\n")
    profile = loading.load_csv_inferred(spark, str(tmp_path), "both")
    expected = [*df.dtypes, ("ID", "string"), ("`id`", "bigint")]
    assert_same_rows(profile.select("column_name", "stored_type").collect(), expected)


def test_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    # Synthetic data: lines that look like records, unescaped quotes and a field spanning splits.
    fields = [
        '"a\n\n1,b,c\n"',
        '5" disk',
        '""',
        "",
        '"\n""\n,"',
        '"é\r\n"","""',
        '",\n"',
        " x ",
    ]
    records = [f"{n},{fields[n % 8]},{fields[n // 8 % 8]}" for n in range(400)]
    records[200:200] = ["", '400,"' + "1,long,field\n" * 500 + '",end']
    for name, line_ending in (("lf.csv", "\n"), ("crlf.csv", "\r\n")):
        (tmp_path / name).write_bytes(
            line_ending.join(["\ufeffid,a.b,c", *records]).encode()
        )
    unsplit_df = flat_files.read_csv_fields(spark, str(tmp_path))
    monkeypatch.setattr(flat_files, "LARGE_FILE_BYTES", 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        split_df = flat_files.read_csv_fields(spark, str(tmp_path))
        assert split_df.select(F.spark_partition_id()).distinct().count() >= 8
    assert (split_df.columns, split_df.count()) == (unsplit_df.columns, 802)
    assert_same_rows(rows(split_df), rows(unsplit_df))


@pytest.mark.parametrize("write", [write_table, write_csv, write_json])
def test_writers_do_not_overwrite_their_input(spark, tmp_path, write):
    path = tmp_path / "in 100%" / "table"
    spark.range(3).write.parquet(str(path))
    for target in (path, path.parent):
        with pytest.raises(ValueError, match="holds input of the same job"):
            write(spark.read.parquet(str(path)), str(target))
    assert spark.read.parquet(str(path)).count() == 3


@pytest.mark.parametrize("write", [write_table, write_csv, write_json])
def test_writers_overwrite_only_previous_spark_output(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("kept")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="notes.txt is no part of a Spark output"):
            write(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "kept"
    for _ in range(2):
        write(spark.range(1), str(tmp_path / "output"))


# Derby ships with Spark and runs embedded in memory, so it needs no server or port.
IN_MEMORY_JDBC_URL = "jdbc:derby:memory:tests;create=true"


def test_table_replace_gives_same_result_for_jdbc_and_catalog(spark, awkward_dir):
    jdbc_result = loading.table_replace(spark, awkward_dir, jdbc_url=IN_MEMORY_JDBC_URL)
    assert_same_rows(
        jdbc_result.collect(), loading.table_replace(spark, awkward_dir).collect()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(5))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(scratch.get_checkpoint_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="a folder that all executors can reach"):
        scratch.get_checkpoint_dir(spark)
