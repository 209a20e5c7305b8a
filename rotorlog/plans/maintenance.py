"""Keeping keyed tables in order: whole batches in, writes merged, files taken back out."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorlog.operators import search
from rotorlog.plans import loads
from rotorlog.sources.commits import State, Write
from rotorlog.sources.store import KeyedTable
from rotorlog.streaming.index import LiveIndex


def compact(table: KeyedTable) -> bool:
    """Merge all stored writes of a table into one; False if there was nothing to merge.

    The merged write holds the visible row of each key as current, so reads need not
    choose between versions any more. Versions that lost stay beside them, for files
    that are withdrawn later. Loads that commit meanwhile are kept.
    """
    state = table.log.latest()
    writes, rejects = state.of(table.name), state.of(table.rejects_name)
    if len(writes) < 2 and all(write.whole for write in writes):
        return False
    merged = table.stage(table.versions(writes))
    merged_rejects = table.stage_rejects(table.stored_rejects(state)) if len(rejects) > 1 else None

    def change(now: State) -> State:
        now = now.with_merged(table.name, writes, merged)
        return now.with_merged(table.rejects_name, rejects, merged_rejects) if merged_rejects else now

    table.log.commit(change)
    return True


def withdraw_files(table: KeyedTable, files: list[str]) -> bool:
    """Take landing files back out of a table, its quarantine and its index; False if they hold none of them.

    Rows that they had replaced come back. Only a commit is written: their rows stay
    stored and are passed over until the next compaction. Loading the files again brings
    them back. ``files`` are names from the manifest, which every reader gets with the commit.
    """
    def holding(rows: DataFrame) -> dict[str, set[str]]:
        found = {}
        for row in rows.filter(F.col("source_file").isin(*files)).select("write", "source_file").distinct().collect():
            found.setdefault(row.write, set()).add(row.source_file)
        return found

    state = table.log.latest()
    rows = holding(table.versions(state.of(table.name))) if files else {}
    rejects = holding(table.stored_rejects(state)) if files else {}
    documents = {write.id: rows[write.source] for write in state.of(LiveIndex.name) if write.source in rows}

    def change(now: State) -> State:
        for name, writes in ((table.name, rows), (table.rejects_name, rejects), (LiveIndex.name, documents)):
            if writes:
                now = now.without_files(name, writes)
        return now

    table.log.commit(change)
    return bool(rows or rejects)


def index_problems(index: LiveIndex, state: State) -> DataFrame:
    """Documents on which the index and its table disagree: doc_id, problem, table_load_id and index_load_id.

    The index lacks a 'missing' one, the table an 'orphan', and a 'stale' one differs in any column.
    """
    wanted = search.to_documents(index.table.visible(state=state), set(index.known_fields))
    columns = [name for name in wanted.columns if name != "doc_id"]
    sides = [docs.select("doc_id", F.struct(*columns).alias(side))
             for docs, side in ((wanted, "wanted"), (index.documents(state), "found"))]
    problem = (F.when(F.col("found").isNull(), "missing").when(F.col("wanted").isNull(), "orphan")
               .when(~F.col("wanted").eqNullSafe(F.col("found")), "stale"))
    return (sides[0].join(sides[1], "doc_id", "full").withColumn("problem", problem).filter("problem is not null")
            .select("doc_id", "problem", F.col("wanted.load_id").alias("table_load_id"), F.col("found.load_id").alias("index_load_id")))


def repair_index(index: LiveIndex) -> DataFrame:
    """Mend an index that doesn't hold what its table does; returns the problems found.

    Only writes of the table whose documents or postings are missing or wrong are indexed
    again. One commit puts them in place, together with what the table doesn't hold any more,
    so readers see the index before or after the repair. What is returned stays as it is.
    """
    state = index.table.log.latest()
    damaged = index.damaged(state)
    index.sync(again=damaged)
    return index_problems(index, state)


def ingest_batches(lines: dict[str, DataFrame], manifest: DataFrame, tables: list[KeyedTable], index: LiveIndex,
                   ids: list[int]) -> None:
    """Take in load batches of all feeds in the order given.

    ``tables`` share a folder, and so does ``index``, which is one of an event table. One
    commit per batch switches all of them, so a batch that stopped part way left no
    trace and can be run again, and so can a finished one. Batches are written in a few
    runs, whatever their number.
    """
    def stage(part: list[int]) -> tuple[list[tuple[loads.StagedLoad, ...]], list[Write]]:
        staged = [loads.stage_loads(lines[table.name], manifest, table, part) for table in tables]
        events = next(of_table[0] for of_table in staged if of_table[0].table.name == index.table.name)
        return list(zip(*staged)), [index.stage(Write(events.rows, events.beside))]

    def switch(state: State, staged: tuple[loads.StagedLoad, ...], documents: list[Write]) -> State:
        for load in staged:
            state = load.put_into(state)
        return index.put_into(state, documents, state.of(index.table.name))

    index.sync()
    log = index.table.log
    with ThreadPoolExecutor(loads.WRITES_AT_ONCE) as pool:
        for batches, documents in pool.map(stage, loads.parts_of(ids)):
            for staged in batches:
                log.commit(lambda state: switch(state, staged, documents))
