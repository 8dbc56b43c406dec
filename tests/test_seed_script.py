"""Insert scripts with made-up statements: quoting, odd layout, and every reason for a rejection."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.operators.seed_script import load_inserts
from boxoffice.sources.insert_scripts import parse_inserts, read_statements

SCRIPT = """-- events
insert into event values ('A1','it''s; a
test','','7/1/2024','9:00',10);insert into event values ('A1  ','again',null,null,null,null);
INSERT INTO Event VALUES ( 'A2' , 'x, y' , null , '07/31/2024', '14:00:00' , 1000 );
insert into event values ('ABCDE','d','v','07/01/2024','14:00',10);
insert into event values ('A3','d','v','2024-07-01','14:00',10);
insert into event values ('A3','d','v','07/01/2024','14:00',40000);
insert into event values (null,'d','v','07/01/2024','14:00',10);
insert into event values ('A3','d','v','08/01/2024','14:00',10);
insert into event values ('A3','d','v','07/01/2024','8:59',0);
insert into event values ('A3','d','v','07/01/2024','8:59',1);
insert into event values ('A3','d');

insert into spectator values (1,'Ann','''');
insert into spectator values (1,'Bob','b');
insert into spectator values ('x','Bob','b');
insert into spectator values (2,'123456789012345678901','b');
insert into ticket values (7,'A1',1);
insert into ticket values (8,'A1',1);
insert into ticket values (9,'A3',1);
insert into ticket values (10,'A2',2);
insert into ticket values (11,null,1);
insert into cancel values (99,'ZZ',5,current_date,'admin');
insert into cancel values (99,'ABCDE',5,current_date,'admin');
call refresh();
"""
REASONS = [
    None, "pk_event_ecode", None, "value_too_long", "invalid_input", "out_of_range", "not_null", "check_edate", "check_emax", "check_etime", "malformed",
    None, "spectator_pkey", "invalid_input", "value_too_long",
    None, "ticket_composite_spec_event", "ticket_fk_ecode", "ticket_fk_sno", None,
    None, "value_too_long", "malformed",
]


def test_script(spark, tmp_path):
    (tmp_path / "seed.sql").write_text(SCRIPT)
    tables, outcomes = load_inserts(parse_inserts(read_statements(spark, str(tmp_path))), "2024-06-15 00:00:00")
    found = outcomes.orderBy("stmt_no").collect()
    assert [(r.stmt_no, r.reason) for r in found] == list(enumerate(REASONS, 1))
    assert all((r.status == "applied") == (r.reason is None) for r in found)
    rows = {name: sorted(tuple(r) for r in df.collect()) for name, df in tables.items()}
    assert rows["event"] == [
        ("A1  ", "it's; a\ntest", "", dt.date(2024, 7, 1), "09:00:00", 10),
        ("A2  ", "x, y", None, dt.date(2024, 7, 31), "14:00:00", 1000),
    ]
    assert rows["spectator"] == [(1, "Ann", "'")]
    assert rows["ticket"] == [(7, "A1  ", 1), (11, None, 1)]
    assert rows["cancel"] == [(99, "ZZ  ", 5, dt.datetime(2024, 6, 15), "admin")]


def test_statements_in_several_files(spark, tmp_path):
    (tmp_path / "a.sql").write_text("insert into t values ('a\r\nb');\n;\n")
    (tmp_path / "b.sql").write_text("insert into t values (';''');")
    found = parse_inserts(read_statements(spark, str(tmp_path))).orderBy("stmt_no").collect()
    assert [(r.table_name, r.fields) for r in found] == [("t", ["a\r\nb"]), ("t", [";'"])]


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of a few statements each."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_statements_stay_where_they_are_read(spark, tmp_path, small_blocks):
    (tmp_path / "a.sql").write_text("".join(f"insert into t values ({i});\n" for i in range(1, 301)))
    found = read_statements(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    # A shuffle would deal them to fewer tasks than there are blocks.
    assert len({r.task for r in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [(r.stmt_no, r.statement.strip()) for r in found] == [(i, f"insert into t values ({i})") for i in range(1, 301)]


def test_texts_with_semicolons_across_blocks(spark, tmp_path, small_blocks):
    texts = [f"{i};" + "it's; \n" * (i % 90) for i in range(200)]
    for name, part in {"a": texts[:120], "b": texts[120:]}.items():
        script = "".join("insert into t values ('{}');\n".format(t.replace("'", "''")) for t in part)
        (tmp_path / f"{name}.sql").write_text(script + f"-- end of {name}\n")
    found = parse_inserts(read_statements(spark, str(tmp_path))).orderBy("stmt_no").collect()
    assert [(r.stmt_no, r.fields) for r in found[:-1]] == [(i, [t]) for i, t in enumerate(texts, 1)]
    assert (found[-1].stmt_no, found[-1].table_name) == (201, "")
