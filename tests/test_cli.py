"""End-to-end CLI tests, from input files to output files."""

import pyarrow.parquet as pq
import pytest

from boxsift.cli import main
from boxsift.streaming.boxes import read_ingested_boxes
from boxsift.streaming.live_tables import LiveTables
from tests.support import Box, assert_same_rows, make_boxes, boxes_to_table, to_tuples


@pytest.mark.parametrize(
    "command",
    [["clean"], ["clean", "--pooled", "--waves", "2"], ["clean-files"], ["watch"]],
    ids=" ".join,
)
def test_clean_and_export(spark, tmp_path, command):
    (tmp_path / "in").mkdir()
    for name in ("hive-3", "hive-4"):
        table = boxes_to_table(
            make_boxes(range(6)) + make_boxes([90]) + make_boxes([200], x=20)
        ).drop_columns("source")
        pq.write_table(table, tmp_path / "in" / f"{name}.parquet")
    cleaner_args = [
        "--cleaner",
        "stationary",
        "--set",
        "duration_limit=4",
        "--set",
        "region=0,50,1640",
    ]
    output_args = [str(tmp_path / "out"), "--removed", str(tmp_path / "audit")]
    main(
        [
            *command,
            str(tmp_path / "in"),
            *output_args,
            "--pattern",
            "*-3",
            *cleaner_args,
        ],
        spark,
    )
    main(["export", *output_args, str(tmp_path / "flat")], spark)
    exported = pq.read_table(
        tmp_path / "flat", columns=["source", "frame", "is_removed"]
    )
    assert_same_rows(
        exported,
        [
            ("hive-3", frame, "false" if frame == 90 else "true")
            for frame in (*range(6), 90, 200)
        ],
    )
    assert list((tmp_path / "audit").rglob("*.parquet"))


def test_unknown_setting_error_lists_valid_settings(spark, tmp_path):
    with pytest.raises(SystemExit, match="lookahead"):
        main(
            [
                "clean",
                "nowhere",
                str(tmp_path),
                "--cleaner",
                "vanishing",
                "--set",
                "look=3",
            ],
            spark,
        )


def test_stream(spark, tmp_path):
    pq.write_table(boxes_to_table([Box(), Box()]), tmp_path / "upload.parquet")
    main(
        ["stream", "ingest", str(tmp_path / "upload.parquet"), str(tmp_path / "live")],
        spark,
    )
    assert to_tuples(
        read_ingested_boxes(LiveTables(spark, str(tmp_path / "live"))).select(
            "n_versions"
        )
    ) == [(2,)]


def test_query(spark, tmp_path, sample_dir):
    main(
        [
            "query",
            "dataset_shape",
            str(sample_dir),
            "--target",
            str(tmp_path / "shape"),
        ],
        spark,
    )
    assert to_tuples(pq.read_table(tmp_path / "shape")) == [
        pq.read_table(sample_dir / "detections.parquet").shape
    ]
