"""Tests that batch and streaming CSV ingestion lose no input lines. All data is synthetic."""

import pytest

from tests.support import values
from tillhouse.plans.bronze import CsvFiles
from tillhouse.plans.refresh import refresh
from tillhouse.streaming.loads import ingest_landing_files


def line(city: str) -> str:
    return f"2024-03-01,SKU0001,online,{city},card,0,0,500"


@pytest.fixture(params=["batch", "stream"])
def load(request, warehouse, tmp_path):
    def ingest_files(
        files: dict[str, str], line_sep: str = "\r\n"
    ) -> tuple[list, list]:
        landing_dir = tmp_path / "landing"
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(content.encode())
        if request.param == "batch":
            refresh(warehouse, CsvFiles(str(landing_dir), line_sep), layers=["bronze"])
        else:
            ingest_landing_files(warehouse, str(landing_dir), line_sep).catch_up()
        cities = values(warehouse.read("sales_raw"), "city")
        return sorted(cities), sorted(
            values(warehouse.read("malformed_sales_lines"), "line")
        )

    return ingest_files


def test_skips_only_first_line_and_splits_only_on_crlf(load):
    cities, malformed = load(
        {
            "blank.csv": f"\r\n{line('A')}\r\n",
            "marked.csv": f"\ufeff\r\n{line('B')}",
            "twice.csv": f"{line('C')}\r\n{line('C')}\r\n",
            "bare.csv": "\r\n".join(
                ["head\ner", line("D\rE"), line('"F\nG"'), "\t", line('H"I')]
            ),
            "short.csv": "h\r\n" + line("J\nK"),
            "unix.csv": f"header\n{line('L')}\n{line('M')}\n",
            "empty.csv": "",
        }
    )
    assert cities == ["A", "B", "C", "D\rE", "F\nG", "J\nK", "L", "M"]
    assert malformed == ["\t", line('H"I')]


def test_file_split_across_partitions_drops_only_header(load, configure):
    configure("spark.sql.files.maxPartitionBytes", 5_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    cities = [f"{number:03}" for number in range(500)]
    assert load({"big.csv": "\n".join(map(line, cities))}, "\n") == (cities[1:], [])


@pytest.mark.parametrize("name", ["_u.csv", "march/week 1/.u.CSV"])
def test_rejects_hidden_csv_file(load, warehouse, name):
    with pytest.raises(ValueError, match=name):
        load({"a.csv": f"header\r\n{line('A')}", name: f"header\r\n{line('B')}"})
    assert warehouse.stored_names() == []


def test_skips_partial_upload_with_warning(load, caplog):
    assert load({"a.csv": f"header\r\n{line('A')}", ".b.csv.part": "head"}) == (
        ["A"],
        [],
    )
    assert ".b.csv.part is hidden" in caplog.text
