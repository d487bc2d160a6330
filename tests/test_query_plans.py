"""Check physical plans for shuffle counts, column pruning and generated code size."""

import re

import pytest

from boxsift.operators.cleaners import CompositeCleaner, StationaryCleaner
from boxsift.queries.evaluation import literal_mode_differences
from boxsift.queries.sweeps import grid_shift_sensitivity
from boxsift.sources.tables import Tables
from tests.support import make_boxes

SAMPLE_BOXES = [
    box
    for x in range(1000, 1400, 40)
    for box in make_boxes([*range(0, 400, 10), 900, 1000], x=x)
]


def test_clip_streaks_use_two_shuffles_and_prune_columns(spark, sample_dir, capsys):
    CompositeCleaner().streaks(Tables(spark, str(sample_dir)).detections).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert (
        "ReadSchema: struct<source:string,frame:bigint,x:double,y:double,width:double,height:double>"
        in plan
    )


def test_small_decision_table_joins_to_boxes_without_shuffle(spark, sample_dir, capsys):
    StationaryCleaner().apply(Tables(spark, str(sample_dir)).detections).explain()
    assert not re.search(
        "hashpartitioning|Python|NestedLoop|Cartesian", capsys.readouterr().out
    )


@pytest.mark.parametrize("query", [literal_mode_differences, grid_shift_sensitivity])
def test_chained_join_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, capsys, query
):
    result = query(spark, str(sample_dir))
    result.collect()
    result.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
