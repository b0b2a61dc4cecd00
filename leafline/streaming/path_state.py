"""The watcher's per-path state, stored as one row of Spark's keyed streaming state.

A row holds the path's stability timer, the release implied by its observations, the release actually made, and
the location of its observations in the log. It is updated from *digests* (see
``stability.summarize_path_observations``), so each key receives one small row per intake however often the path
is observed. State is stored in RocksDB, which writes only changed rows. Its Bloom filters rule out unseen paths,
and hits are verified against the key itself, so no earlier release is read for a new path. All times here are
Unix epoch microseconds.

The overhead of Spark's Python call per state row far exceeds the work per path. When a watcher starts with a
large backlog, its paths are therefore hash-bucketed into shared rows, whose number scales with the backlog.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, fields
from operator import itemgetter
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leafline.functions.times import from_unix_micros
from leafline.operators.stability import SIGNATURE_COLUMNS, is_present, wait_micros
from leafline.schemas import Table
from leafline.sources import filesystem
from leafline.sources.tables import empty_table

# Digests and notices are serialized as JSON, since pandas would lose nanosecond precision in a column with nulls.
DIGESTS = Table("digests", {"path": "string", "digest": "string"})

# A notice either releases a path at ``ready_at`` or requests a replay of its observations from ``replay_from``
# onward, within the intake ``ranges``, the last of which ends at ``intake``.
NOTICES = Table(
    "notices",
    {
        "path": "string",
        "ready_at": "bigint",
        "replay_from": "bigint",
        "intake": "bigint",
        "ranges": "array<array<bigint>>",
    },
)

_MIN_TIMESTAMP = -(2**63)
_MAX_RANGES = 24
_PATHS_PER_SHARED_ROW = 64
# Leaves headroom for paths that arrive after the backlog.
_FEWEST_SHARED_ROWS = 1 << 14

Digest = Mapping[str, Any]


class Release(NamedTuple):
    ready_at: int
    size_bytes: int
    mtime_ns: int
    released_at: int | None
    stable_since: int


class IntakeRange(NamedTuple):
    """A range of intakes, with the times of a path's earliest and latest observations in that range."""

    first: int
    last: int
    earliest: int
    latest: int


@dataclass
class PathState:
    """Stability and release state for one path.

    ``settled`` is the release implied by all observations so far. ``made`` is the first release, which late
    observations do not change.

    ``since`` and the file signature form the stability timer, which stops once the path has settled. While
    ``late_from`` is set, state after that time is unreliable and the path awaits a replay.
    """

    intakes: list[IntakeRange] = field(default_factory=list)
    settled: Release | None = None
    made: Release | None = None
    is_announced: bool = False
    since: int | None = None
    size_bytes: int | None = None
    mtime_ns: int | None = None
    last_delivered: int | None = None
    late_from: int | None = None

    @classmethod
    def of_row(
        cls, intakes: list, settled: tuple | None, made: tuple | None, *rest: int | None
    ) -> PathState:
        return cls(
            [IntakeRange(*span) for span in intakes],
            settled and Release(*settled),
            made and Release(*made),
            *rest,
        )

    def as_row(self) -> tuple:
        intakes, settled, made, *rest = vars(self).values()
        return (
            list(map(tuple, intakes)),
            settled and tuple(settled),
            made and tuple(made),
            *rest,
        )

    def take(self, digest: Digest, wait: int) -> None:
        """Apply the digest of a new intake or a replay. Duplicate and stale digests are skipped."""
        last_intake = self.intakes[-1].last if self.intakes else -1
        if not digest["is_replay"] and digest["intake"] > last_intake:
            self._add(digest, wait)
            self._note(digest)
        elif (
            digest["is_replay"]
            and digest["intake"] == last_intake
            and self.late_from is not None
        ):
            self._restate(digest)

    def notice(self, wait: int) -> dict[str, Any] | None:
        """Return the replay request or release to emit, if any, after all available digests are applied.

        A release is emitted only once.
        """
        if self.late_from is not None:
            # The unchanged period before a late observation had not settled, so it began less than
            # ``wait`` before any of its observations.
            earlier_times = [
                ts
                for span in self.intakes
                for ts in (span.earliest, span.latest)
                if ts < self.late_from
            ]
            replay_from = max(earlier_times) - wait if earlier_times else _MIN_TIMESTAMP
            ranges = [
                (span.first, span.last)
                for span in self.intakes
                if span.latest >= replay_from
            ]
            return {
                "replay_from": replay_from,
                "intake": self.intakes[-1].last,
                "ranges": ranges,
            }
        self.made = self.made or self.settled
        if self.is_announced or self.made is None:
            return None
        self.is_announced = True
        return {"ready_at": self.made.ready_at}

    def _add(self, digest: Digest, wait: int) -> None:
        first_seen = digest["first_seen"]
        delivery_times = (digest["first_delivered"], self.last_delivered)
        delivery_gap = (
            1 if None in delivery_times else delivery_times[0] - delivery_times[1]
        )
        is_late = not digest["is_orderly"] or any(
            span.latest >= first_seen for span in self.intakes
        )
        if delivery_gap < 0 or (delivery_gap == 0 and is_late):
            self.late_from = _MIN_TIMESTAMP
        elif self.late_from is not None:
            self.late_from = min(self.late_from, first_seen)
        elif is_late and not (self.settled and self.settled.ready_at < first_seen):
            self.late_from = first_seen
        elif not self.settled:
            self._run_clock(digest, wait)

    def _run_clock(self, digest: Digest, wait: int) -> None:
        release = digest["release"]
        since = digest["since"]
        leading_obs = digest["lead"]
        if leading_obs and itemgetter(*SIGNATURE_COLUMNS)(leading_obs[0]) == (
            self.size_bytes,
            self.mtime_ns,
        ):
            candidates = (
                obs | {"stable_since": self.since}
                for obs in leading_obs
                if obs["ready_at"] >= self.since + wait
            )
            release = next(candidates, release)
            since = self.since if digest["is_unbroken"] else since
        self._adopt({**digest, "release": release, "since": since})

    def _restate(self, digest: Digest) -> None:
        """Apply a replay digest.

        Only a replay of deliveries identifies the ``made`` release, and only a full replay can overwrite it.
        """
        if "made" in digest:
            previous_release = (
                None if self.late_from == _MIN_TIMESTAMP else self.made or self.settled
            )
            self.made = previous_release or _to_release(digest["made"])
        self._adopt(digest)
        self.late_from = None

    def _adopt(self, digest: Digest) -> None:
        self.settled = _to_release(digest["release"])
        self.since, self.size_bytes, self.mtime_ns = itemgetter(
            "since", *SIGNATURE_COLUMNS
        )(digest)

    def _note(self, digest: Digest) -> None:
        """Record the digest's intake range and latest delivery time.

        Ranges are merged as they age, which bounds the row size while a replay reads little more than it needs.
        """
        intake, ranges = digest["intake"], self.intakes
        ranges.append(
            IntakeRange(intake, intake, digest["first_seen"], digest["last_seen"])
        )
        if len(ranges) > _MAX_RANGES:
            merge_idx = min(
                range(_MAX_RANGES),
                key=lambda i: (ranges[i + 1].last - ranges[i].first)
                / (intake - ranges[i].first),
            )
            first, last, earliest, latest = zip(
                *ranges[merge_idx : merge_idx + 2], strict=True
            )
            ranges[merge_idx : merge_idx + 2] = [
                IntakeRange(min(first), max(last), min(earliest), max(latest))
            ]
        self.last_delivered = max(
            {self.last_delivered, digest["last_delivered"]} - {None}, default=None
        )


def _bigint_struct_ddl(tuple_type: type) -> str:
    return f"struct<{', '.join(f'{name}: bigint' for name in tuple_type._fields)}>"


_PATH_STATE_TABLE = Table(
    "path_state",
    {state_field.name: "bigint" for state_field in fields(PathState)}
    | dict.fromkeys(["settled", "made"], _bigint_struct_ddl(Release))
    | {
        "intakes": f"array<{_bigint_struct_ddl(IntakeRange)}>",
        "is_announced": "boolean",
    },
)
_SHARED_STATE_TABLE = Table(
    "shared_state",
    {
        "paths": f"array<struct<path: string, state: struct<{_PATH_STATE_TABLE.schema}>>>"
    },
)


def to_digests(rows: DataFrame, *, is_replay: bool) -> DataFrame:
    """Serialize rows from ``summarize_path_observations`` as ``DIGESTS``. They must also have an ``intake`` column."""
    flagged_df = rows.withColumn("is_replay", lit(is_replay))
    digest = to_json(
        struct(flagged_df.drop("path").columns), {"ignoreNullFields": "false"}
    )
    return flagged_df.select("path", digest.alias("digest"))


def shared_rows_for(digest_count: int) -> int:
    """Return the number of shared state rows for a backlog, or 0 if it is small enough for one row per path."""
    row_count = max(_FEWEST_SHARED_ROWS, digest_count // _PATHS_PER_SHARED_ROW)
    return row_count if digest_count >= 2 * row_count else 0


def notices(
    digests: DataFrame, stable_seconds: float, num_buckets: int = 0
) -> DataFrame:
    """Apply a stream of ``DIGESTS`` to the path states and return the resulting stream of ``NOTICES``.

    ``num_buckets`` is the number of shared state rows, or 0 for one row per path. It must not change
    while the stream's checkpoint is in use.
    """
    wait = wait_micros(stable_seconds)

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = {}
        digests_by_path = defaultdict(list)
        json_notices = []
        if group_state.exists:
            states = (
                dict(group_state.get[0]) if num_buckets else {key[0]: group_state.get}
            )
        for pdf in pdf_iter:
            for *_, path, digest_json in pdf.to_numpy():
                digests_by_path[path].append(json.loads(digest_json))
        for path, path_digests in digests_by_path.items():
            state = PathState.of_row(*states[path]) if path in states else PathState()
            for digest in sorted(path_digests, key=itemgetter("intake", "is_replay")):
                state.take(digest, wait)
            if notice := state.notice(wait):
                json_notices.append(json.dumps({"path": path, **notice}))
            states[path] = state.as_row()
        group_state.update((list(states.items()),) if num_buckets else states[key[0]])
        if json_notices:
            yield pd.DataFrame({"notice": json_notices})

    if num_buckets:
        bucket = pmod(xxhash64("path"), lit(num_buckets)).alias("row")
        grouped = digests.select(bucket, *DIGESTS.columns).groupBy("row")
        state_table = _SHARED_STATE_TABLE
    else:
        grouped = digests.groupBy("path")
        state_table = _PATH_STATE_TABLE
    json_notices = grouped.applyInPandasWithState(
        update_state,
        "notice string",
        state_table.schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return json_notices.select(inline(array(from_json("notice", NOTICES.schema))))


def read_path_states(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read each ``path`` and its ``PathState`` fields as of the stream's last committed micro-batch."""
    if not any(
        name.isdigit() for name, _ in filesystem.scan(f"{checkpoint_dir}/commits")
    ):
        return empty_table(spark, _PATH_STATE_TABLE).withColumn("path", lit(""))
    state_df = spark.read.load(checkpoint_dir, "statestore").select(
        "key.*", "value.groupState.*"
    )
    return (
        state_df.select(inline("paths")).select("path", "state.*")
        if "paths" in state_df.columns
        else state_df
    )


def settled(states: DataFrame) -> DataFrame:
    """Return each path's first period that met the stability threshold, based on all observations so far."""
    releases = states.where(isnotnull("settled")).select("path", "settled.*")
    return releases.select(
        "path",
        _micros_to_timestamp("stable_since"),
        _micros_to_timestamp("ready_at"),
        *SIGNATURE_COLUMNS,
    )


def pending(states: DataFrame) -> DataFrame:
    """Return the paths that still exist and have never been released."""
    time_bounds = {
        "first_seen": array_min("intakes.earliest"),
        "last_seen": array_max("intakes.latest"),
    }
    pending_df = states.where(isnull("made") & is_present()).withColumns(time_bounds)
    return pending_df.select(
        "path",
        _micros_to_timestamp("first_seen"),
        _micros_to_timestamp("since", "last_change_at"),
        _micros_to_timestamp("last_seen"),
        *SIGNATURE_COLUMNS,
    )


def overturned(states: DataFrame) -> DataFrame:
    """Return releases invalidated by late observations, with the corrected values in the ``final_*`` columns."""
    made_signature, final_signature = (
        struct(*(f"{release}.{name}" for name in SIGNATURE_COLUMNS))
        for release in ("made", "settled")
    )
    verdict = (
        when(isnull("settled"), "never_stable")
        .when(made_signature != final_signature, "other_version")
        .when(col("settled.ready_at") > col("made.ready_at"), "too_early")
    )
    return states.where(isnotnull("made") & verdict.isNotNull()).select(
        "path",
        verdict.alias("verdict"),
        *(
            _micros_to_timestamp(f"made.{name}", name)
            for name in ("released_at", "ready_at")
        ),
        *(f"made.{name}" for name in SIGNATURE_COLUMNS),
        _micros_to_timestamp("settled.ready_at", "final_ready_at"),
        *(col(f"settled.{name}").alias(f"final_{name}") for name in SIGNATURE_COLUMNS),
    )


def _to_release(observation: Mapping[str, int] | None) -> Release | None:
    return observation and Release(**observation)


def _micros_to_timestamp(column: str, alias: str | None = None) -> Column:
    return from_unix_micros(col(column)).alias(alias or column)
