"""Adding spectators and events, and restoring tickets known only from the audit log.

Value rules are row-local, so every request is first checked on its own.
The only rule that depends on earlier requests is the primary key: among the
requests that pass every row-local rule, the first one (in `seq` order) for a
key not already stored is applied and every later one is a duplicate.  A
rejected request never blocks a later one, because rejected rows are dropped
before the first request per key is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import (
    breaks_emax,
    breaks_etime,
    code_too_long,
    fit_text,
    field,
    first_reason,
    pad_code,
    parse_long,
    parse_time,
    parse_ymd,
    too_long,
)
from boxoffice.operators.joins import join_in_parts, looked_up
from boxoffice.schema import TEXT_LEN, Tables
from boxoffice.session import cut_lineage
from boxoffice.sources.commands import requests_of

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def first_new_key(checked: DataFrame, stored_keys: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Adds `dup`: true for rows (with NULL `reason`) whose key is stored or taken by an earlier such row."""
    order_struct = F.struct(*order)
    # Conditional minimum over all rows, filtered after the aggregate, so the
    # optimiser never copies the parsing expressions into a pushed-down filter.
    firsts = (
        checked.groupBy(key)
        .agg(F.min(F.when(F.col("reason").isNull(), order_struct)).alias("_first"))
        .where(F.col("_first").isNotNull())
        .join(stored_keys, key, "left_anti")
        .select(F.col("_first").alias("_ord"), F.lit(True).alias("_is_first"))
    )
    marked = checked.withColumn("_ord", order_struct).join(firsts, "_ord", "left")
    return marked.withColumn("dup", F.col("reason").isNull() & F.col("_is_first").isNull()).drop("_ord", "_is_first")


# ---------------------------------------------------------------------------
# Spectators from A lines
# ---------------------------------------------------------------------------


def insert_spectators_from_commands(t: Tables, command_lines: DataFrame) -> tuple[Tables, DataFrame]:
    """Apply `A#sno#sname#semail` lines in seq order.  Outcomes: (seq, sno, status, reason)."""
    reqs = requests_of(command_lines, "A").select(
        "seq",
        F.size("fields").alias("n"),
        parse_long(field("fields", 1)).alias("sno"),
        field("fields", 2).alias("sname"),
        field("fields", 3).alias("semail"),
    )
    reason = first_reason(
        (F.col("n") < 3, "malformed"),
        (F.col("sno").isNull(), "invalid_input"),
        (too_long("sname", TEXT_LEN) | too_long("semail", TEXT_LEN), "value_too_long"),
    )
    checked = reqs.withColumn("reason", reason)
    decided = first_new_key(checked, t.spectator.select("sno"), "sno", ["seq"])
    final_reason = F.when(F.col("dup"), F.lit("spectator_pkey")).otherwise(F.col("reason"))
    outcomes = decided.select(
        "seq",
        "sno",
        "sname",
        "semail",
        F.when(final_reason.isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        final_reason.alias("reason"),
    )
    added = outcomes.where(F.col("status") == "applied").select(
        "sno", fit_text("sname", TEXT_LEN).alias("sname"), fit_text("semail", TEXT_LEN).alias("semail")
    )
    return t.replace(spectator=t.spectator.unionByName(added)), outcomes.select("seq", "sno", "status", "reason")


# ---------------------------------------------------------------------------
# Events from B lines
# ---------------------------------------------------------------------------


def insert_events_from_commands(t: Tables, command_lines: DataFrame) -> tuple[Tables, DataFrame]:
    """Apply `B#ecode#edesc#elocation#edate#etime#emax` lines in seq order.

    Lines failing the client's screens (code of exactly 4 characters, date in
    July 2024) are `skipped`; the others are checked against every table rule.
    Outcomes: (seq, ecode, status, reason).
    """
    def f(i: int):
        return field("fields", i)

    reqs = requests_of(command_lines, "B").select(
        "seq",
        F.size("fields").alias("n"),
        f(1).alias("ecode"),
        f(2).alias("edesc"),
        f(3).alias("elocation"),
        parse_ymd(f(4)).alias("edate"),
        parse_time(f(5)).alias("etime"),
        parse_long(f(6)).alias("emax_long"),
    )
    screened = (F.length("ecode") == 4) & F.coalesce(
        (F.year("edate") == 2024) & (F.month("edate") == 7), F.lit(False)
    )
    reason = first_reason(
        (F.col("n") < 6, "malformed"),
        (~screened, "skipped"),
        (too_long("edesc", TEXT_LEN) | too_long("elocation", TEXT_LEN), "value_too_long"),
        (F.col("etime").isNull() | F.col("emax_long").isNull(), "invalid_input"),
        (~F.col("emax_long").between(SMALLINT_MIN, SMALLINT_MAX), "out_of_range"),
        (breaks_emax("emax_long"), "check_emax"),
        (breaks_etime("etime"), "check_etime"),
    )
    checked = reqs.withColumn("reason", reason)
    decided = first_new_key(checked, t.event.select("ecode"), "ecode", ["seq"])
    final_reason = F.when(F.col("dup"), F.lit("pk_event_ecode")).otherwise(F.col("reason"))
    status = (
        F.when(final_reason.isNull(), F.lit("applied"))
        .when(final_reason == "skipped", F.lit("skipped"))
        .otherwise(F.lit("rejected"))
    )
    outcomes = decided.select(
        "*", status.alias("status"), F.when(final_reason != "skipped", final_reason).alias("final_reason")
    )
    added = outcomes.where(F.col("status") == "applied").select(
        "ecode",
        fit_text("edesc", TEXT_LEN).alias("edesc"),
        fit_text("elocation", TEXT_LEN).alias("elocation"),
        "edate",
        "etime",
        F.col("emax_long").cast("smallint").alias("emax"),
    )
    return t.replace(event=t.event.unionByName(added)), outcomes.select(
        "seq", "ecode", "status", F.col("final_reason").alias("reason")
    )


# ---------------------------------------------------------------------------
# Tickets from the audit log
# ---------------------------------------------------------------------------


def insert_tickets(t: Tables, candidates: DataFrame) -> tuple[Tables, DataFrame]:
    """Insert tickets that already carry numbers, deciding them one by one in `ord` order.

    `candidates` has (tno, ecode, sno, ord) with `ord` unique and orderable.
    First failing rule: 'not_null' (no number), 'value_too_long' (code over 4),
    'ticket_pkey' (number taken), 'ticket_composite_spec_event' (event and
    holder pair taken; pairs with a NULL never conflict), 'ticket_fk_ecode',
    'ticket_fk_sno' (NULL references pass).  Candidates that share neither number
    nor pair with another ticket are decided by themselves.  Among the others two keys
    interact, so acceptance runs in rounds: each round accepts every remaining valid
    candidate that comes first on both its number and its pair, then drops the candidates
    those accepted ones block.  The first remaining candidate is always
    accepted, so the rounds end.  Outcomes: (tno, ecode, sno, ord, status, reason).
    """
    code_long = F.coalesce(code_too_long("ecode"), F.lit(False))
    cands = candidates.select(
        "tno", F.when(~code_long, pad_code("ecode")).alias("ecode"), F.col("ecode").alias("raw_ecode"), "sno", "ord",
        first_reason((F.col("tno").isNull(), "not_null"), (code_long, "value_too_long")).alias("early"),
    )
    has_pair = F.col("ecode").isNotNull() & F.col("sno").isNotNull()
    # Only stored tickets that a candidate could collide with are shuffled further.
    rows = t.ticket.count()
    pairs = t.ticket.select("ecode", "sno").where(has_pair)
    stored_pairs = cut_lineage(join_in_parts(pairs, cands.select("ecode", "sno"), ["ecode", "sno"], "left_semi", rows).distinct())
    stored_numbers = cut_lineage(join_in_parts(t.ticket.select("tno"), cands.select("tno"), ["tno"], "left_semi", rows).distinct())

    def shared(key: list[str], stored: DataFrame, name: str) -> DataFrame:
        """Values of `key` that several candidates or a stored ticket hold."""
        often = cands.select(*key).dropna().groupBy(*key).count().where("count > 1").select(*key)
        return looked_up(often.unionByName(stored.select(*key)).distinct().withColumn(name, F.lit(True)))

    def missing(key: str, known: DataFrame, name: str) -> DataFrame:
        named = cands.select(key).dropna().distinct()
        return looked_up(named.join(known.select(key), key, "left_anti").withColumn(name, F.lit(True)))

    checked = (
        cands.join(shared(["tno"], stored_numbers, "same_tno"), "tno", "left")
        .join(shared(["ecode", "sno"], stored_pairs, "same_pair"), ["ecode", "sno"], "left")
        .join(missing("ecode", t.event, "no_event"), "ecode", "left")
        .join(missing("sno", t.spectator, "no_holder"), "sno", "left")
        .withColumns({"ev_ok": F.col("no_event").isNull(), "sp_ok": F.col("no_holder").isNull()})
    )
    contested = F.coalesce("same_tno", "same_pair").isNotNull()
    alone = checked.where(~contested).withColumn(
        "reason", F.coalesce("early", first_reason((~F.col("ev_ok"), "ticket_fk_ecode"), (~F.col("sp_ok"), "ticket_fk_sno")))
    )
    flagged = cut_lineage(
        cut_lineage(checked.where(contested).select(*cands.columns, "ev_ok", "sp_ok"))
        .join(stored_numbers.withColumn("tno_stored", F.lit(True)), "tno", "left")
        .join(stored_pairs.withColumn("in_book", F.lit(True)), ["ecode", "sno"], "left")
    )
    remaining = flagged.where(
        F.col("early").isNull() & F.col("tno_stored").isNull() & F.col("in_book").isNull() & F.col("ev_ok") & F.col("sp_ok")
    ).select("tno", "ecode", "sno", "ord", has_pair.alias("has_pair"))
    accepted_parts = []
    while not remaining.isEmpty():
        first_t = remaining.groupBy("tno").agg(F.min("ord").alias("ord")).withColumn("ft", F.lit(True))
        first_p = remaining.where("has_pair").groupBy("ecode", "sno").agg(F.min("ord").alias("ord")).withColumn("fp", F.lit(True))
        now = (
            remaining.join(first_t.select("ord", "ft"), "ord", "left")
            .join(first_p.select("ord", "fp"), "ord", "left")
            .where(F.col("ft").isNotNull() & (F.col("fp").isNotNull() | ~F.col("has_pair")))
            .select("tno", "ecode", "sno", "ord", "has_pair")
        )
        now = cut_lineage(now)
        accepted_parts.append(now)
        remaining = cut_lineage(
            remaining.join(now.select("tno"), "tno", "left_anti").join(
                now.where("has_pair").select("ecode", "sno"), ["ecode", "sno"], "left_anti"
            )
        )

    accepted = flagged.select("tno", "ecode", "sno", "ord", has_pair.alias("has_pair")).limit(0)
    for part in accepted_parts:
        accepted = accepted.unionByName(part)
    acc_t = accepted.select(F.col("tno"), F.col("ord").alias("acc_ord_t"))
    acc_p = accepted.where("has_pair").select("ecode", "sno", F.col("ord").alias("acc_ord_p"))
    judged = flagged.join(accepted.select("ord", F.lit(True).alias("accepted")), "ord", "left").join(acc_t, "tno", "left").join(
        acc_p, ["ecode", "sno"], "left"
    )
    reason = first_reason(
        (F.col("early").isNotNull(), "__early"),
        (F.col("tno_stored").isNotNull() | (F.col("acc_ord_t").isNotNull() & (F.col("acc_ord_t") < F.col("ord"))), "ticket_pkey"),
        (F.col("in_book").isNotNull() | (F.col("acc_ord_p").isNotNull() & (F.col("acc_ord_p") < F.col("ord"))), "ticket_composite_spec_event"),
        (~F.col("ev_ok"), "ticket_fk_ecode"),
        (~F.col("sp_ok"), "ticket_fk_sno"),
    )
    outcomes = judged.select(
        "tno",
        F.coalesce("ecode", "raw_ecode").alias("ecode"),
        "sno",
        "ord",
        F.when(F.col("accepted").isNotNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("accepted").isNull(), F.when(reason == "__early", F.col("early")).otherwise(reason)).alias("reason"),
    )
    status = F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status")
    outcomes = outcomes.unionByName(alone.select("tno", F.coalesce("ecode", "raw_ecode").alias("ecode"), "sno", "ord", status, "reason"))
    ticket = t.ticket.unionByName(accepted.select("tno", "ecode", "sno")).unionByName(alone.where("reason is null").select("tno", "ecode", "sno"))
    return t.replace(ticket=ticket), outcomes


def restore_audited_tickets(t: Tables) -> tuple[Tables, DataFrame]:
    """Re-insert tickets that survive only in the audit log, keeping their old numbers.

    Candidates are the distinct (tno, ecode, sno) of audit rows whose number
    is not a live ticket, decided in order of earliest audit date, then tno,
    ecode, sno, by :func:`insert_tickets`.  Outcomes: (tno, ecode, sno,
    status, reason).
    """
    logged = t.cancel.groupBy("tno", "ecode", "sno").agg(F.min("cdate").alias("first_cdate"))
    gone = join_in_parts(logged, t.ticket.select("tno"), ["tno"], "left_anti", t.ticket.count())
    cands = gone.select("tno", "ecode", "sno", F.struct("first_cdate", "tno", "ecode", "sno").alias("ord"))
    new, outcomes = insert_tickets(t, cut_lineage(cands))
    return new, outcomes.drop("ord")


def clean_tables(t: Tables) -> Tables:
    """The four tables emptied, schemas kept."""
    return t.replace(**{name: df.limit(0) for name, df in t.items()})

