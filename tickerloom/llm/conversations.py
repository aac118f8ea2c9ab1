"""Finding the structural faults of conversations, and repairing them at the lowest cost.

The unit of work is a piece: a run of one conversation's turns that fits in a row. An ordinary conversation is one
piece, and its texts are shuffled once and never leave the JVM. A longer one is sorted and cut across the cluster.
Its pieces are summarized in parallel, only those summaries are walked in order to find the cost vector and the state
at each cut, and then each piece is repaired by itself. The result does not depend on the cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm import frames
from tickerloom.llm.turn_edits import (
    ROLE_INITIALS,
    START,
    STATES,
    TRUNCATED,
    UNUSABLE,
    Costs,
    Vector,
)
from tickerloom.operators.arrow import Columns, repartition_by_keys
from tickerloom.operators.ordering import with_range_slices
from tickerloom.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_or_skew_join,
    skew_join_with_counts,
)
from tickerloom.runtime import materialize_parquet

PIECE_BYTES = 4 * 2**20
COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

# What a turn weighs in a piece apart from its role and text.
_TURN_BYTES = 256
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = [".", "!", "?"]
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_SORT_COLUMNS = ["turn", "role", "text"]
_PIECE_KEY = ["conversation", "piece"]
_NEIGHBOUR_SCHEMA = "struct<turn: bigint, initial: string>"


class Repair:
    """The repair of a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A conversation's rows are taken by turn, nulls first, and within a turn by role and text. Each row's first fault
    counts: it is blank if it has only white space, a duplicate if its role and text came earlier, and truncated if
    it does not end a sentence. Blank rows and duplicates, among them repeated rows, are always deleted. A null role
    or text is read as one space, and rows with a null ``conv_id`` form one conversation. Texts and conversations
    may be of any length, and an empty table gives no rows. ``piece_bytes`` bounds a task and affects no result.
    """

    def __init__(
        self, rows: DataFrame, costs: Costs = Costs(), piece_bytes: int = PIECE_BYTES
    ):
        texts = (
            F.coalesce(F.make_valid_utf8(name), F.lit(" ")).alias(name)
            for name in ("role", "text")
        )
        # As a struct, a null id matches itself in joins.
        turns = rows.select(
            F.struct("conv_id").alias("conversation"),
            F.col("turn").cast("bigint"),
            *texts,
        )
        weights = turns.groupBy("conversation").agg(
            F.sum(_estimate_turn_bytes()).alias("weight")
        )
        long = materialize_parquet(
            weights.where(F.col("weight") > piece_bytes).select("conversation")
        )
        self._cut = None
        if not long.isEmpty():
            long_turns = broadcast_or_skew_join(
                turns, long, ["conversation"], "left_semi", MAX_BROADCAST_ROWS
            )
            self._cut = _repair_pieces(
                _with_checkpoints(_split_into_pieces(long_turns, piece_bytes), costs),
                costs,
            )
            turns = broadcast_or_skew_join(
                turns, long, ["conversation"], "left_anti", MAX_BROADCAST_ROWS
            )
        self._whole = _repair_pieces(_to_single_pieces(turns, costs), costs)

    def turns(self) -> DataFrame:
        """The repaired rows: ``conv_id``, a ``position`` to sort by, the old ``turn``, ``role``, ``text`` and ``edit``.

        ``edit`` is K for a kept row, R for one with a new role, and I for an inserted one, which has no old turn.
        """
        pieces = (
            self._whole if self._cut is None else self._whole.unionByName(self._cut)
        )
        rows = pieces.select(
            "conversation.conv_id",
            "piece",
            F.posexplode("repaired").alias("place", "row"),
        )
        return rows.select(
            "conv_id", F.struct("piece", "place").alias("position"), "row.*"
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Per ``conv_id``: its faults, and the ``cost``, ``audit`` and ``repaired_sha256`` of its repair.

        ``gaps`` counts the missing turn numbers, and ``illegal`` the neighbours whose roles may not follow each other.
        ``audit`` has the initials of the edits, and the digest is that of the repaired ``role:text`` lines. The ids in
        ``expected`` that have no rows are reported as empty conversations. A digest cannot be split, so the pieces
        of a long conversation stream through one task for it, one at a time.
        """
        lines = F.array_join(
            F.transform(
                "repaired", lambda row: F.concat_ws(":", row["role"], row["text"])
            ),
            "\n",
        )
        report = self._whole.select(
            "conversation",
            *COUNT_COLUMNS,
            "audit",
            F.sha2(lines, 256).alias("repaired_sha256"),
        )
        if self._cut is not None:
            pieces = self._cut.select(
                *_PIECE_KEY,
                *COUNT_COLUMNS,
                "audit",
                lines.cast("binary").alias("lines"),
            )
            schema = report.drop("conversation").schema.toDDL()
            report = report.union(
                _map_sorted_pieces(pieces, F.asc("piece"), _merge_piece_reports, schema)
            )
        if expected is not None:
            ids = expected.select(F.struct("conv_id").alias("conversation")).distinct()
            empty = dict.fromkeys(COUNT_COLUMNS, 0) | {
                "audit": "",
                "repaired_sha256": hashlib.sha256().hexdigest(),
            }
            report = report.join(ids, "conversation", "full").fillna(empty)
        return report.select(
            "conversation.conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"
        )


def _estimate_turn_bytes() -> Column:
    return F.octet_length("role").cast("bigint") + F.octet_length("text") + _TURN_BYTES


def _group_turns(turns: DataFrame, *key: str) -> DataFrame:
    """One row per key with its ``rows`` in order and their ``kinds``. Turns say if they were ``seen`` before."""
    ending = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    is_cut_off = ~ending.isin(_SENTENCE_ENDS)
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(is_cut_off, "truncated")
    )
    row = F.struct(
        *_SORT_COLUMNS,
        "seen",
        F.left("role", F.lit(1)).alias("initial"),
        fault.alias("fault"),
    )

    def kind(row: Column) -> Column:
        flag = (
            F.when(row["fault"].isNull(), 0)
            .when(row["fault"] == "truncated", TRUNCATED)
            .otherwise(UNUSABLE)
        )
        return (
            F.array_position(F.lit(list(ROLE_INITIALS)), row["initial"]) + flag
        ).cast("tinyint")

    pieces = turns.groupBy(*key).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return pieces.withColumn("kinds", F.transform("rows", kind))


def _to_single_pieces(turns: DataFrame, costs: Costs) -> DataFrame:
    """Each conversation as one piece."""
    seen = (
        F.row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    return _group_turns(
        repartition_by_keys(turns, ["conversation"]).withColumn("seen", seen),
        "conversation",
    ).withColumns(
        {
            "piece": F.lit(0).cast("bigint"),
            "previous": F.lit(None).cast(_NEIGHBOUR_SCHEMA),
            "state": F.lit(START),
            "after": F.lit(list(costs.at_end())).cast("array<double>"),
            "is_last": F.lit(True),
        }
    )


def _split_into_pieces(turns: DataFrame, piece_bytes: int) -> DataFrame:
    """Conversations of any length as stored pieces, whose numbers rise with the turns."""
    # With a number of their own, even identical rows can be dealt to several slices.
    numbered = materialize_parquet(
        turns.withColumn("row_no", F.monotonically_increasing_id())
    )
    by_slice = Window.partitionBy("conversation", "slice").orderBy(
        *_SORT_COLUMNS, "row_no"
    )
    first_of_slice = F.shiftleft(F.col("slice").cast("bigint"), 40)
    placed = with_range_slices(
        numbered, ["conversation", *_SORT_COLUMNS, "row_no"]
    ).withColumns(
        {
            "place": first_of_slice + F.row_number().over(by_slice),
            "piece": first_of_slice
            + F.floor(F.sum(_estimate_turn_bytes()).over(by_slice) / piece_bytes),
            "content": F.sha2(F.concat(F.sha2("role", 256), "text"), 256),
        }
    )
    placed = materialize_parquet(placed)
    content = ["conversation", "content"]
    firsts = materialize_parquet(
        placed.groupBy(content).agg(
            F.min("place").alias("first"), F.count("*").alias("n_rows")
        )
    )
    marked = skew_join_with_counts(placed, firsts, content, "n_rows").withColumn(
        "seen", F.col("place") > F.col("first")
    )
    return materialize_parquet(
        _group_turns(repartition_by_keys(marked, _PIECE_KEY), *_PIECE_KEY)
    )


def _with_checkpoints(pieces: DataFrame, costs: Costs) -> DataFrame:
    """Add what links a piece to the others: the vector ``after`` it, its first ``state`` and the ``previous`` row."""

    def cross(kinds: pa.Array) -> Columns:
        return {
            "crossing": pa.array([costs.crossing(run) for run in kinds.to_pylist()])
        }

    def backward(summaries: Iterable[dict]) -> Iterator[dict]:
        after = np.array(costs.at_end(), float)
        for number, summary in enumerate(summaries):
            yield {"piece": summary["piece"], "after": after, "is_last": number == 0}
            after = (np.array(summary["crossing"]) + after[:, None]).min(axis=0)

    def leave(kinds: pa.Array, vectors: pa.Array) -> Columns:
        runs = zip(kinds.to_pylist(), vectors.to_pylist())
        return {
            "exits": np.array(
                [
                    [[*costs.edits(run, s, after)][-1].state for s in STATES]
                    for run, after in runs
                ]
            )
        }

    def forward(summaries: Iterable[dict]) -> Iterator[dict]:
        state, previous = START, None
        for summary in summaries:
            yield summary | {"state": state, "previous": previous}
            state = summary["exits"][state]
            previous = summary["last"]

    last = F.struct(
        *(F.element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "initial"))
    ).alias("last")
    outlines = repartition_by_keys(
        pieces.select(*_PIECE_KEY, "kinds", last), _PIECE_KEY
    )
    checkpoint = "after array<double>, is_last boolean"
    crossed = frames.with_arrow_columns(
        outlines, cross, [F.col("kinds")], "crossing array<array<double>>"
    )
    vectors = _map_sorted_pieces(
        crossed.select(*_PIECE_KEY, "crossing"),
        F.desc("piece"),
        backward,
        f"piece long, {checkpoint}",
    )
    outlines = outlines.join(vectors.hint("merge"), _PIECE_KEY)
    walked = frames.with_arrow_columns(
        outlines, leave, [F.col("kinds"), F.col("after")], "exits array<int>"
    ).drop("kinds")
    starts = _map_sorted_pieces(
        walked,
        F.asc("piece"),
        forward,
        f"piece long, {checkpoint}, state int, previous {_NEIGHBOUR_SCHEMA}",
    )
    return pieces.join(materialize_parquet(starts), _PIECE_KEY)


def _repair_pieces(pieces: DataFrame, costs: Costs) -> DataFrame:
    """Each piece's counts, its ``audit`` and its ``repaired`` rows."""

    def plan(
        kinds: tuple[int, ...], state: int, after: Vector, is_last: bool
    ) -> tuple[str, int, list[dict]]:
        edits = list(costs.edits(kinds, state, after))
        edits += costs.closing(edits[-1].state) if is_last else []
        places = iter(range(len(kinds)))
        steps = [
            dict(
                edit=e.letter,
                place=-1 if e.letter == "I" else next(places),
                role=e.new_role,
            )
            for e in edits
        ]
        return (
            "".join(edit.letter for edit in edits),
            sum(edit.cost for edit in edits),
            steps,
        )

    def plan_all(*columns: pa.Array) -> Columns:
        # Most conversations are short, and share their pattern of roles and faults with many others.
        planned = cache(plan)
        rows = zip(*(column.to_pylist() for column in columns))
        plans = [
            planned(tuple(kinds), state, tuple(after), is_last)
            for kinds, state, after, is_last in rows
        ]
        return dict(zip(("audit", "cost", "steps"), map(pa.array, zip(*plans))))

    def edited(step: Column) -> Column:
        old = F.get("rows", step["place"])
        role = F.coalesce(step["role"], old["role"])
        text = F.coalesce(old["text"], F.lit(""))
        return F.struct(
            old["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
        )

    def over_neighbours(count: Callable[[Column, Column], Column]) -> Column:
        rows = F.transform(
            "rows",
            lambda row: F.struct(
                row["turn"].alias("turn"), row["initial"].alias("initial")
            ),
        )
        counts = F.array_compact(
            F.zip_with(F.array_prepend(rows, F.col("previous")), rows, count)
        )
        return F.aggregate(counts, F.lit(0).cast("bigint"), F.try_add)

    def n_faults(name: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda fault: fault == name))
            .cast("bigint")
            .alias(name)
        )

    gaps = over_neighbours(
        lambda a, b: F.greatest(F.try_subtract(b["turn"], a["turn"]) - 1, F.lit(0))
    )
    illegal = over_neighbours(
        lambda a, b: (
            ~F.concat(a["initial"], b["initial"]).isin(_VALID_ROLE_TRANSITIONS)
        ).cast("long")
    )
    schema = "audit string, cost bigint, steps array<struct<edit: string, place: int, role: string>>"
    planned = frames.with_arrow_columns(
        pieces, plan_all, [*map(F.col, ("kinds", "state", "after", "is_last"))], schema
    )
    return planned.select(
        *_PIECE_KEY,
        gaps.alias("gaps"),
        *map(n_faults, ("blank", "duplicate", "truncated")),
        illegal.alias("illegal"),
        "cost",
        "audit",
        F.transform(F.filter("steps", lambda step: step["edit"] != "D"), edited).alias(
            "repaired"
        ),
    )


def _merge_piece_reports(pieces: Iterable[dict]) -> Iterator[dict]:
    """A long conversation's report from its pieces."""
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for piece in pieces:
        totals = {name: total + piece[name] for name, total in totals.items()}
        audits.append(piece["audit"])
        if piece["lines"]:
            digest.update(separator + piece["lines"])
            separator = b"\n"
    yield totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _map_sorted_pieces(
    pieces: DataFrame,
    order: Column,
    walk: Callable[[Iterable[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """The rows that ``walk`` yields as each conversation's pieces stream past it; no conversation is held whole."""
    result = StructType(
        [pieces.schema["conversation"], *StructType.fromDDL(schema)]
    ).toNullable()
    layout = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, own in groupby(rows, itemgetter("conversation")):
            for row in walk(own):
                yield pa.RecordBatch.from_pylist(
                    [row | {"conversation": conversation}], layout
                )

    ordered = repartition_by_keys(pieces, ["conversation"]).sortWithinPartitions(
        "conversation", order
    )
    return frames.limit_arrow_batch_size(ordered).mapInArrow(run, result)
