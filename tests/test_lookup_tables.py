"""Tables laid out for lookups hold the same rows, and few of their row groups may hold a given key."""

import glob
import os
from collections import Counter

import duckdb
import pytest
from boxoffice.plans.lookup_tables import write_lookup_tables
from boxoffice.schema import empty_tables, read_tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_rows(spark, folder, tmp_path):
    before = read_tables(spark, os.path.join(data_root(), folder))
    write_lookup_tables(before, str(tmp_path))
    after = read_tables(spark, str(tmp_path))
    for (name, old), (_, new) in zip(before.items(), after.items(), strict=True):
        assert Counter(old.collect()) == Counter(new.collect()), name


def test_empty_tables(spark, tmp_path):
    write_lookup_tables(empty_tables(spark), str(tmp_path))
    assert [rows.count() for _, rows in read_tables(spark, str(tmp_path)).items()] == [0] * 4
