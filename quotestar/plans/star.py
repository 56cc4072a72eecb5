"""Star loads: sectors, companies, dates, then facts, each an insert-only merge from staging.

``load_star`` rereads all of staging, as the warehouse's daily job does, so a
load that stopped part way is completed by running it again.
``load_star_new_loads`` gives the same star while reading only the staging
loads that arrived since the last completed load, plus the history of any
company that entered the dimension since then; it is what the day-by-day loads
use.  ``LoadsAhead`` works out what many loads add in one pass, for streams
and for days to catch up on.  ``load_star_incremental`` reads only new loads and
nothing else, trading completeness for speed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar import schemas
from quotestar.functions.joins import join_small
from quotestar.operators import merge
from quotestar.sources.warehouse import Warehouse

STAR_STEPS = ("dim_sector", "dim_company", "dim_date", "fact_prices")

#: So many (date, company) pairs are sent to every task, at about 50 bytes each.
FEW_PAIRS = 1_000_000

_LEDGER = T.StructType(
    [T.StructField("last_load_id", T.LongType()), T.StructField("max_company_sk", T.LongType())]
)


_AUDIT = ("star_load_id bigint, step_no int, table_name string, rows_inserted bigint, rows_after bigint, "
          "staging_loads array<bigint>, finished_at timestamp")


def _order(key: str, in_load_order: bool) -> list:
    """Key order of new members: the natural key, or first by the load that brought them."""
    return ["first_load", key] if in_load_order else [key]


def load_dim_sector(wh: Warehouse, staging: DataFrame, generation: int | None = None,
                    in_load_order: bool = False) -> int:
    """Add unseen staged sector names, keyed after the greatest existing key in code-point order.

    With ``in_load_order`` members are numbered by the load that first staged
    them, then by name, as loading each load in turn would have numbered them.
    """
    dim = wh.read_star("dim_sector", generation)
    keyed, n = merge.keyed_members(merge.sector_members(staging, dim), dim, "sector_sk",
                                   _order("sector_name", in_load_order))
    return wh.append_star("dim_sector", keyed, generation) if n else 0


def load_dim_company(wh: Warehouse, staging: DataFrame, generation: int | None = None,
                     in_load_order: bool = False) -> int:
    """Add unseen company names staged with a known sector, each with one sector key."""
    dim_sector = wh.read_star("dim_sector", generation)
    dim = wh.read_star("dim_company", generation)
    members = merge.company_members(staging, dim_sector, dim)
    keyed, n = merge.keyed_members(members, dim, "company_sk", _order("company_name", in_load_order))
    return wh.append_star("dim_company", keyed, generation) if n else 0


def load_dim_date(wh: Warehouse, staging: DataFrame, generation: int | None = None,
                  numbering: str = "iso", in_load_order: bool = False) -> int:
    """Add unseen staged trade dates with their calendar attributes.

    A calendar holds at most 366 days a year, so new dates are always few
    enough to be numbered by one ordered window.
    """
    dim = wh.read_star("dim_date", generation)
    keyed, n = merge.keyed_members(merge.date_members(staging, dim), dim, "date_sk",
                                   _order("trade_date", in_load_order), bounded=True)
    if not n:
        return 0
    return wh.append_star("dim_date", merge.with_date_attributes(keyed, numbering), generation)


def load_fact_prices(wh: Warehouse, staging: DataFrame, generation: int | None = None,
                     years: list | None = None, added_by: int | None = None) -> int:
    """Add one fact per unseen (date, company), measures from its first-written staged bar.

    ``years`` limits the existing fact read to those partitions, when the
    caller knows the candidates' years; with none, no candidate can be there yet.
    Without it all of staging is looked through for pairs that lack a fact, and
    bars are read only from the loads that staged such pairs first.
    ``added_by`` is kept beside the facts: the staging load whose star load adds them.
    """
    dim_date = wh.read_star("dim_date", generation)
    dim_company = wh.read_star("dim_company", generation)
    fact = wh.read_star("fact_prices", generation)
    if years is not None:
        fact = fact.where(F.col("trade_year").isin(years) if years else F.lit(False))
    elif not fact.isEmpty():
        missing = merge.missing_pairs(staging, dim_date, dim_company, fact).checkpoint()
        loads = dict(missing.groupBy("load_id").count().collect())
        if not loads:
            return 0
        if sum(loads.values()) <= FEW_PAIRS:  # bars of other pairs then drop out before they are dealt out
            missing = F.broadcast(missing)
        bars = merge.resolve_fact_keys(staging.where(F.col("load_id").isin(list(loads))), dim_date, dim_company)
        facts = merge.first_written_bars(bars.join(missing, ["date_sk", "company_sk"], "left_semi"))
        return wh.append_star("fact_prices", facts.withColumn("added_by", F.lit(added_by).cast("long")), generation)
    facts = merge.new_facts(staging, dim_date, dim_company, fact).withColumn("added_by", F.lit(added_by).cast("long"))
    return wh.append_star("fact_prices", facts, generation)


class _Steps(dict):
    """Rows inserted per table, and when each step ended."""

    def __init__(self, *args):
        super().__init__(*args)
        self.ended: dict = {}

    def __setitem__(self, table: str, rows: int) -> None:
        super().__setitem__(table, rows)
        self.ended[table] = dt.datetime.now(dt.timezone.utc)


def star_load_audit(wh: Warehouse) -> DataFrame:
    """Per star load and step: the rows inserted, the table's size after it, and the staging loads read for the first time."""
    return wh.read_table("star_load_audit", _AUDIT)


def _audit(wh: Warehouse, steps: list[_Steps], read: list[list[int]]) -> None:
    """Record completed star loads; ``read`` has the staging loads that each of them read."""
    past = star_load_audit(wh).groupBy("table_name").agg(
        F.max("star_load_id").alias("last"), F.max_by("rows_after", "star_load_id").alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("staging_loads"))).alias("loads")).collect()
    number = max((r["last"] for r in past), default=0)
    known = {load for r in past for load in r["loads"]}
    sizes = {r["table_name"]: r["rows"] for r in past}
    for t in STAR_STEPS:
        if t not in sizes:  # the first record counts what there was before
            sizes[t] = wh.read_star(t).count() - sum(s.get(t, 0) for s in steps)
    rows = []
    for counts, loads in zip(steps, read):
        number, new = number + 1, sorted(set(loads) - known)
        known.update(new)
        for n, t in enumerate(STAR_STEPS, 1):
            sizes[t] += counts.get(t, 0)
            rows.append((number, n, t, int(counts.get(t, 0)), int(sizes[t]), new, counts.ended.get(t) or dt.datetime.now(dt.timezone.utc)))
    wh.write_table("star_load_audit", wh.spark.createDataFrame(rows, _AUDIT).coalesce(1))


def _run_steps(wh: Warehouse, src: DataFrame, steps, generation, numbering,
               in_load_order: bool = False, added_by: int | None = None) -> _Steps:
    counts = _Steps()
    for step in steps:
        if step == "dim_sector":
            counts[step] = load_dim_sector(wh, src, generation, in_load_order)
        elif step == "dim_company":
            counts[step] = load_dim_company(wh, src, generation, in_load_order)
        elif step == "dim_date":
            counts[step] = load_dim_date(wh, src, generation, numbering, in_load_order)
        elif step == "fact_prices":
            counts[step] = load_fact_prices(wh, src, generation, added_by=added_by)
        else:
            raise ValueError(f"unknown star step {step!r}")
    return counts


def load_star(wh: Warehouse, staging: DataFrame | None = None, steps=STAR_STEPS,
              generation: int | None = None, numbering: str = "iso") -> dict:
    """Run the star merges in order over all of staging and return rows inserted per table.

    Each dimension is reread after it is written, so later steps see its new
    members.  ``steps`` runs a prefix of the merges, as a stopped load would
    have.  A complete load over the whole staging table is recorded, so the
    next ``load_star_new_loads`` starts after it.
    """
    with wh.star_lock():
        whole = staging is None
        src = wh.read_staging() if whole else staging
        newest = src.agg(F.max("load_id")).first()[0] if whole else None
        counts = _run_steps(wh, src, steps, generation, numbering, added_by=newest)
        if whole and tuple(steps) == STAR_STEPS and generation is None:
            if newest is not None:
                _record(wh, int(newest))
            _audit(wh, [counts], [wh.staged_loads()])
    return counts


def _ledger(wh: Warehouse, staging: DataFrame | None = None) -> tuple:
    """(last load fully in the star, company key reached then, newest staged load).

    The ledger and staging are read in one job.
    """
    led = wh.read_table("star_load_ledger", _LEDGER).agg(
        F.max_by(F.struct("last_load_id", "max_company_sk"), "last_load_id").alias("r")
    ).select(F.col("r.last_load_id").alias("a"), F.col("r.max_company_sk").alias("b"),
             F.lit(None).cast("long").alias("c"))
    if staging is not None:
        led = led.unionByName(staging.agg(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
                                          F.max("load_id").alias("c")))
    rows = led.collect()
    done = max((int(r["a"]) for r in rows if r["a"] is not None), default=0)
    mark = max((int(r["b"]) for r in rows if r["b"] is not None), default=0)
    newest = max((int(r["c"]) for r in rows if r["c"] is not None), default=None)
    return done, mark, newest


def _record(wh: Warehouse, load_id: int, company_sk: int | None = None) -> None:
    """Note that staging loads up to ``load_id`` are fully in the star, with the company key reached."""
    if company_sk is None:
        company_sk = wh.read_star("dim_company").agg(F.max("company_sk")).first()[0]
    row = wh.spark.createDataFrame([(int(load_id), int(company_sk or 0))], _LEDGER)
    wh.write_table("star_load_ledger", row.coalesce(1))


def last_loaded_load_id(wh: Warehouse) -> int:
    """The greatest staging load a completed star load has consumed, 0 when none has."""
    return _ledger(wh)[0]


def load_star_new_loads(wh: Warehouse) -> dict:
    """Star load over staging loads newer than the last completed one.

    The result equals running ``load_star`` after each new load in turn: new
    members are numbered by the load that first staged them, then by natural
    key, and each fact takes its first-written bar.  With every earlier load
    already in the star, only two kinds of staged rows
    can add anything: rows of the new loads, and older rows of companies that
    entered dim_company since the last completed load (rows staged before
    their company had a sector).  Both are read; the fact side is read only
    for the candidates' years.
    """
    with wh.star_lock():
        staging = wh.read_staging()
        done, company_mark, newest = _ledger(wh, staging)
        if newest is None or newest <= done:
            _audit(wh, [_Steps()], [[]])
            return {t: 0 for t in STAR_STEPS}
        fresh = staging.where(F.col("load_id") > F.lit(done))
        counts = _run_steps(wh, fresh, STAR_STEPS[:3], None, "iso", in_load_order=True)
        joined = wh.read_star("dim_company").where(F.col("company_sk") > F.lit(company_mark))
        history = join_small(
            staging.where(F.col("load_id") <= F.lit(done)), joined.select("company_name"), "company_name", "left_semi",
        )
        candidates = fresh.unionByName(history)
        # Candidate years are bounded by the calendar.
        years = [r[0] for r in candidates.where(F.col("trade_date").isNotNull()).select(F.year("trade_date")).distinct().collect()]
        counts["fact_prices"] = load_fact_prices(wh, candidates, years=years, added_by=newest) if years else 0
        _record(wh, newest, None if counts["dim_company"] else company_mark)
        _audit(wh, [counts], [[n for n in wh.staged_loads() if n <= newest]])
    return counts


class LoadsAhead:
    """What each of several staging loads adds to the star, worked out together and let in load by load.

    The number of Spark jobs does not grow with the number of loads.  Members and facts are written aside under the load that
    adds them, with the keys and bars that ``load_star`` after each load would give, and ``admit`` moves one load's share into
    the star.  Use it as a context manager: it holds the star lock throughout.  ``done`` records how far the loads came; after
    a stop before it, the next run works out again what is missing.
    """

    def __init__(self, wh: Warehouse, aside: str, loads: list[int]):
        self.wh, self.loads, self.staged = wh, loads, wh.read_table(aside, schemas.STAGING)
        self.aside = f"{aside}-star"

    def __enter__(self) -> LoadsAhead:
        self._lock = self.wh.star_lock()
        self._lock.__enter__()
        try:
            self._work_out()
        except BaseException:
            self._lock.__exit__(None, None, None)
            raise
        return self

    def __exit__(self, *exc) -> None:
        self._lock.__exit__(None, None, None)

    def _with_new(self, table: str, members: DataFrame, key: str, name: str, bounded: bool = False) -> DataFrame:
        """The dimension with the members that the loads add; ``for_load`` is the load that adds one, 0 for those already there."""
        dim = self.wh.read_star(table)
        there = dim.withColumn("for_load", F.lit(0).cast("long"))
        keyed, n = merge.keyed_members(members, dim, key, _order(name, True), bounded)
        if not n:
            return there
        new = merge.with_date_attributes(keyed, kept=["first_load"]) if table == "dim_date" else keyed
        self.added[table] = self.wh.set_aside_star(self.aside, table, new.withColumn("for_load", F.col("first_load")))
        return there.unionByName(self.added[table])

    def _work_out(self) -> None:
        wh, staged = self.wh, self.staged
        #: Loads that are in staging already, in part or from a run that stopped.
        self.begun = sorted(set(self.loads) & set(wh.staged_loads()))
        self.last, company_mark, _ = _ledger(wh)
        self.added: dict[str, DataFrame] = {}
        sectors = self._with_new("dim_sector", merge.sector_members(staged, wh.read_star("dim_sector")), "sector_sk", "sector_name")
        companies = self._with_new("dim_company", merge.company_members(staged, sectors, wh.read_star("dim_company")),
                                   "company_sk", "company_name")
        dates = self._with_new("dim_date", merge.date_members(staged, wh.read_star("dim_date")), "date_sk", "trade_date", True)
        self.star = {"dim_sector": sectors, "dim_company": companies, "dim_date": dates}
        self.top_company = int(companies.agg(F.max("company_sk")).first()[0] or 0)

        rows = staged.withColumn("for_load", F.col("load_id"))
        if self.top_company > company_mark and self.last:  # rows staged before their company had a sector
            joined = companies.where(F.col("company_sk") > F.lit(company_mark)).select("company_name")
            older = wh.read_staging().where(F.col("load_id") <= F.lit(self.last)).join(joined, "company_name", "left_semi")
            rows = rows.unionByName(older.withColumn("for_load", F.lit(self.loads[0]).cast("long")))
        years = [r[0] for r in rows.where(F.col("trade_date").isNotNull()).select(F.year("trade_date")).distinct().collect()]
        if years:
            # A bar reaches the star with its own load, or with the later one that brings its company's sector.
            entered = companies.select("company_sk", F.col("for_load").alias("entered"))
            keyed = merge.resolve_fact_keys(rows, dates, companies).join(entered, "company_sk") \
                .withColumn("for_load", F.greatest("for_load", "entered"))
            fact = wh.read_star("fact_prices").where(F.col("trade_year").isin(years))
            facts = merge.first_written_bars(keyed, ["for_load"]).join(
                fact.select("date_sk", "company_sk"), ["date_sk", "company_sk"], "left_anti")
            self.added["fact_prices"] = wh.set_aside_star(self.aside, "fact_prices", facts.withColumn("added_by", F.col("for_load")))
        self.counts = {n: _Steps(dict.fromkeys(STAR_STEPS, 0)) for n in self.loads}
        sizes = [df.groupBy("for_load").count().withColumn("name", F.lit(t)) for t, df in self.added.items()]
        for r in reduce(DataFrame.unionByName, sizes).collect() if sizes else []:
            self.counts[r["for_load"]][r["name"]] = r["count"]
        self.admitted: list[int] = []

    def admit(self, load_id: int) -> dict:
        """Let one load's members and facts into the star; rows inserted per table."""
        counts = self.counts[load_id]
        for table in STAR_STEPS:
            if counts[table]:
                self.wh.admit_star(self.aside, table, load_id)
            counts[table] = counts[table]  # notes when the step ended
        self.admitted.append(load_id)
        return counts

    def done(self) -> None:
        """Record that the loads are fully in the star, with all that is kept beside it."""
        _record(self.wh, max(self.last, *self.admitted), self.top_company)
        _audit(self.wh, [self.counts[n] for n in self.admitted], [[n] for n in self.admitted])


def load_star_incremental(wh: Warehouse) -> dict:
    """Star load over staging loads newer than the last one loaded, matched against the whole star.

    Faster than a full rescan, but a row of an older load whose company only
    later gains a sector never reaches the fact.  The greatest load consumed is
    recorded for the next run.
    """
    with wh.star_lock():
        staging = wh.read_staging()
        done, company_mark, newest = _ledger(wh, staging)
        fresh = staging.where(F.col("load_id") > F.lit(done))
        counts = _run_steps(wh, fresh, STAR_STEPS, None, "iso", added_by=newest)
        if newest is not None and newest > done:
            _record(wh, newest, company_mark)  # older rows of new companies are still unread
        _audit(wh, [counts], [[n for n in wh.staged_loads() if n > done]])
    return counts


def star_view(wh: Warehouse, generation: int | None = None) -> DataFrame:
    """The fact joined to its date, company and sector dimensions, every fact once."""
    return merge.star_view(
        wh.read_star("fact_prices", generation), wh.read_star("dim_date", generation),
        wh.read_star("dim_company", generation), wh.read_star("dim_sector", generation),
    )


def star_rows(wh: Warehouse, generation: int | None = None) -> DataFrame:
    """Star rows with a non-null close: the input of every report."""
    return merge.star_rows(star_view(wh, generation))


def counts_frame(spark, counts: dict, label: str = "rows_inserted") -> DataFrame:
    """Per-table counts as a two-column frame."""
    return spark.createDataFrame(
        [(t, int(n)) for t, n in counts.items()], f"table_name string, {label} bigint"
    )


def table_sizes(wh: Warehouse, tables=("staging",) + STAR_STEPS, generation: int | None = None) -> dict:
    """Row counts of staging and the star tables."""
    out = {}
    for t in tables:
        df = wh.read_staging() if t == "staging" else wh.read_star(t, generation)
        out[t] = df.count()
    return out
