"""Tests for the inbox watcher against a sequential Python reference implementation."""

import random
import re
import time
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyarrow.fs import LocalFileSystem

from leafline.operators import deliveries, ordered_groups
from leafline.schemas import DELIVERIES, OBSERVATIONS
from leafline.sources import filesystem
from leafline.sources.tables import stream_table
from leafline.streaming import path_state, polling
from leafline.streaming.batch_log import BatchLog
from leafline.streaming.watcher import InboxWatcher
from tests.builders import (
    at,
    sorted_values,
    append_part_file,
    delete_last_commit,
    make_df,
    write_file_tree,
    values,
)
from tests.images import png


def random_observations(seed: int) -> list[tuple]:
    """Generate observations of files that change, stall, disappear and reappear, with duplicates and timestamp ties."""
    rng, rows = random.Random(seed), []
    for name, num_observations in {
        "hot": 240,
        **{f"leaf{i}": 12 for i in range(40)},
    }.items():
        signature = (None, None)
        second = rng.randrange(20)
        for _ in range(num_observations):
            if rng.random() < 0.35:
                signature = rng.choice([None, 0, 1, 1]), rng.choice(
                    [None, 2**60 + 1, 2**60 + 1, 2**60 + 2]
                )
            second += rng.choice([0, 0.5, 1, 1]) / (
                4 if name == "hot" and second < 25 else 1
            )
            rows.append((f"inbox/{name}.JPG", *signature, at(second)))
    return rows


def random_deliveries(seed: int) -> list[tuple]:
    """Generate early, late and duplicate deliveries for unstable files with long gaps between observations.

    Every fourth file has its observations delivered in order.
    """
    rng, rows = random.Random(seed), []
    for file_index in range(120):
        second = 0
        for _ in range(200 if file_index == 1 else 7):
            second += rng.choice([0, 1, 1, 2, 3, 20])
            observation = (
                f"inbox/{file_index}.png",
                rng.choice([None, 1, 1, 1, 2]),
                2**60 + 1,
                at(second),
            )
            delays = (
                rng.choices([-9, 0, 0, 0, 5, 70], k=rng.choice([1, 1, 2]))
                if file_index % 4
                else [0]
            )
            rows += [(*observation, at((second + delay) // 2 * 2)) for delay in delays]
    return rows


def simulate_watcher(observations: list[tuple]) -> tuple[list, list, list]:
    """Return the expected events, releases and pending paths for the observations."""
    events, releases, pending = [], {}, []
    distinct = {row[:4] for row in observations}
    sorted_rows = sorted(
        distinct,
        key=lambda row: (row[0], row[3], *(-1 if n is None else n for n in row[1:3])),
    )
    for path, path_rows in groupby(sorted_rows, key=lambda row: row[0]):
        previous = None
        stable_since = None
        event_count = 0
        first_seen = None
        for _, size, mtime, observed_at in path_rows:
            signature = None if None in (size, mtime) else (size, mtime)
            first_seen = first_seen or observed_at
            if signature != previous:
                event = (
                    "vanished"
                    if signature is None
                    else "modified" if previous else "created"
                )
                previous = signature
                stable_since = observed_at
                event_count = event_count + 1
                events.append((path, event_count, event, observed_at, size, mtime))
            elif signature and observed_at - stable_since >= timedelta(seconds=3):
                releases.setdefault(
                    path, (path, stable_since, observed_at, size, mtime)
                )
        if signature and path not in releases:
            pending.append((path, first_seen, stable_since, observed_at, size, mtime))
    return tuple(
        sorted(rows, key=repr) for rows in (events, releases.values(), pending)
    )


def expected_first_releases(rows: list[tuple]) -> dict[str, tuple]:
    """Return each path's first release with its delivery time appended, rerunning the simulation per delivery."""
    first_releases = {}
    for delivered_at in sorted({row[4] for row in rows}):
        delivered_rows = [
            row
            for row in rows
            if row[4] <= delivered_at and row[0] not in first_releases
        ]
        first_releases |= {
            release[0]: (*release, delivered_at)
            for release in simulate_watcher(delivered_rows)[1]
        }
    return first_releases


@pytest.mark.usefixtures("many_partitions")
def test_path_split_across_tasks_reaches_stateful_operator_as_one_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordered_groups, "LARGE_GROUP_ROWS", 20)
    rows = random_observations(1) + [
        ("inbox/still.png", 5, 5, at(tenth / 10)) for tenth in range(150)
    ]
    append_part_file(tmp_path, OBSERVATIONS, rows)
    watcher = InboxWatcher(spark, tmp_path / "state")
    watcher.start_intake(stream_table(spark, tmp_path, OBSERVATIONS)).awaitTermination()
    (release_query := watcher.start_release()).awaitTermination()
    assert (
        sorted_values(watcher.events()),
        sorted_values(watcher.settled()),
        sorted_values(watcher.pending()),
    ) == simulate_watcher(rows)
    assert release_query.lastProgress.numInputRows == len({row[0] for row in rows})


@pytest.mark.parametrize("late_share", [0, 0.3])
def test_restarts_replays_and_late_rows_do_not_change_the_result(
    spark, tmp_path, late_share
):
    rows = random_observations(2)
    rng = random.Random(3)
    arrivals = sorted(
        rows,
        key=lambda row: row[3] + timedelta(seconds=15 * (rng.random() < late_share)),
    )
    released_by_batch = {}
    for start in range(0, len(rows), len(rows) // 3):
        ignored = [
            (path, 1, 1, at(start)) for path in ("inbox/a.txt", "inbox/sub/a.jpg")
        ]
        append_part_file(
            tmp_path, OBSERVATIONS, arrivals[start : start + len(rows) // 3] + ignored
        )
        watcher = InboxWatcher(
            spark,
            tmp_path,
            on_release=lambda df, batch_id: released_by_batch.update(
                {batch_id: values(df, "path")}
            ),
        )
        watcher.catch_up(stream_table(spark, tmp_path, OBSERVATIONS))
        for stream in ("intake", "release") if start == 0 else ():
            delete_last_commit(tmp_path / stream)

    (events, releases, pending), released_paths = simulate_watcher(rows), [
        path for paths in released_by_batch.values() for path in paths
    ]
    assert (sorted_values(watcher.events()), sorted_values(watcher.settled())) == (
        events,
        releases,
    )
    assert (
        sorted_values(watcher.pending())
        == [row for row in pending if row[0] not in released_paths]
        != []
    )
    assert sorted(released_paths) == sorted(
        {release[0] for release in releases} | set(values(watcher.overturned(), "path"))
    )
    if not late_share:
        assert sorted_values(watcher.releases()) == [
            (row[0], row[2]) for row in releases
        ]


def test_first_releases_are_found_across_time_slices(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "_SLICE_SECONDS", 1)
    rows = random_deliveries(4)
    releases_df = deliveries.find_first_releases(
        make_df(spark, DELIVERIES, rows), stable_seconds=3
    )
    assert sorted_values(releases_df) == sorted(
        expected_first_releases(rows).values(), key=repr
    )


@pytest.mark.parametrize("is_in_order", [True, False])
def test_overturned_releases_do_not_depend_on_batch_boundaries(
    spark, tmp_path, is_in_order
):
    rows = random_deliveries(5)
    arrivals = (
        sorted(rows, key=lambda row: row[4])
        if is_in_order
        else random.Random(6).sample(rows, len(rows))
    )
    for batch in (arrivals[:300], arrivals[300:]):
        append_part_file(tmp_path, DELIVERIES, batch)
        watcher = InboxWatcher(spark, tmp_path / "state").catch_up(
            stream_table(spark, tmp_path, DELIVERIES)
        )

    expected = []
    final_releases = {path: release for path, _, *release in simulate_watcher(rows)[1]}
    for path, _, *first, released_at in expected_first_releases(rows).values():
        final = final_releases.get(path, [None] * 3)
        verdict = (
            "never_stable"
            if path not in final_releases
            else "other_version" if final[1:] != first[1:] else "too_early"
        )
        if verdict != "too_early" or final[0] > first[0]:
            expected.append((path, verdict, released_at, *first, *final))
    assert (
        sorted_values(watcher.overturned()) == sorted(expected, key=repr)
        and len({row[1] for row in expected}) == 3
    )


def test_large_backlog_paths_share_state_rows_across_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(path_state, "_FEWEST_SHARED_ROWS", 4, raising=False)
    rows = sorted(random_deliveries(5), key=lambda row: row[4])
    for batch in (rows[:300], rows[300:]):
        append_part_file(tmp_path, DELIVERIES, batch)
        watcher = InboxWatcher(spark, tmp_path / "state").catch_up(
            stream_table(spark, tmp_path, DELIVERIES)
        )
        assert spark.read.load(f"{watcher.root}/release", "statestore").count() == 4

    (_, releases, pending), first_releases = simulate_watcher(
        rows
    ), expected_first_releases(rows)
    assert sorted_values(watcher.settled()) == releases
    assert sorted_values(watcher.pending()) == [
        row for row in pending if row[0] not in first_releases
    ]
    assert sorted_values(watcher.releases()) == sorted(
        ((row[0], row[2]) for row in first_releases.values()), key=repr
    )
    never_stable_df = watcher.overturned().filter("verdict = 'never_stable'")
    never_stable_paths = first_releases.keys() - {release[0] for release in releases}
    assert (
        dict(values(never_stable_df, "path", "released_at"))
        == {path: first_releases[path][-1] for path in never_stable_paths}
        != {}
    )


def test_shared_state_rows_grow_with_the_backlog():
    counts = [0, 1000, 100_000, 6_400_000, 64_000_000]
    assert list(map(path_state.shared_rows_for, counts)) == [
        0,
        0,
        16_384,
        100_000,
        1_000_000,
    ]


# Observations that trigger a release, and a late-arriving one showing that the file changed between them.
SETTLING = [("inbox/a.jpg", 1, 1, at(0)), ("inbox/a.jpg", 1, 1, at(4))]
LATE = [("inbox/a.jpg", 2, 2, at(2))]


def test_backlog_is_fully_ingested_before_any_release(spark, tmp_path):
    for name, observations in {"b": SETTLING, "c": LATE}.items():
        append_part_file(
            tmp_path,
            OBSERVATIONS,
            [*observations, *((f"inbox/{name}.jpg", *row[1:]) for row in SETTLING)],
        )
    for row in reversed(SETTLING):
        append_part_file(tmp_path, OBSERVATIONS, [("inbox/d.jpg", *row[1:])])
    released_batches = []
    watcher = InboxWatcher(
        spark,
        tmp_path / "state",
        on_release=lambda df, _: released_batches.append(sorted_values(df, "path")),
    )
    watcher.catch_up(
        stream_table(spark, tmp_path, OBSERVATIONS, maxFilesPerTrigger="1")
    )
    assert released_batches == [["inbox/b.jpg", "inbox/c.jpg", "inbox/d.jpg"]]


def test_views_are_empty_without_observations(spark, tmp_path):
    append_part_file(tmp_path, OBSERVATIONS, [])
    watcher = InboxWatcher(spark, tmp_path / "state").catch_up(
        stream_table(spark, tmp_path, OBSERVATIONS)
    )
    views = (
        watcher.events,
        watcher.pending,
        watcher.overturned,
        watcher.ignored_uploads,
        watcher.releases,
    )
    assert all(view().isEmpty() for view in views)


def test_new_observations_update_only_affected_state_rows_without_reading_history(
    spark, tmp_path, monkeypatch
):
    watcher = InboxWatcher(spark, tmp_path / "state")
    folders_read = []
    original_read = BatchLog._read
    monkeypatch.setattr(
        BatchLog,
        "_read",
        lambda log, folders: folders_read.extend(folders)
        or original_read(log, folders),
    )

    def measure_batch_io(names, seconds) -> tuple[int, set[int]]:
        """Run a batch; return the updated state row count and the batch IDs read for observations or releases."""
        folders_read.clear()
        append_part_file(
            tmp_path,
            OBSERVATIONS,
            [
                (f"inbox/{name}.jpg", 1, 1, at(second))
                for name in names
                for second in seconds
            ],
        )
        watcher.start_intake(
            stream_table(spark, tmp_path, OBSERVATIONS)
        ).awaitTermination()
        (release_query := watcher.start_release()).awaitTermination()
        batch_ids = {
            int(re.fullmatch(r".*/batch_id=(\d+)", folder).group(1))
            for folder in folders_read
        }
        return release_query.lastProgress.stateOperators[0].numRowsUpdated, batch_ids

    assert measure_batch_io(range(20_000), [0, 4]) == (20_000, {0})
    assert measure_batch_io(range(20_000, 20_030), [1]) == (30, {1})
    assert measure_batch_io(range(19_990, 20_020), [8]) == (30, {2})
    assert measure_batch_io([20_025], [0]) == (1, {1, 3})
    monkeypatch.undo()
    assert watcher.releases().count() == 20_020


@pytest.mark.parametrize("has_deliveries", [False, True])
def test_replays_are_exact_and_lookback_is_roughly_bounded_by_lateness(has_deliveries):
    def build_summary(observations, batch_id, is_replay):
        """Emulate ``summarize_path_observations`` for (event time in seconds, size, delivery time) tuples."""
        observations, candidates = sorted(observations), []
        for i, (observed_at, size, delivered) in enumerate(observations):
            stable_since = (
                candidates[-1]["stable_since"]
                if i and observations[i - 1][1] == size
                else observed_at
            )
            candidates.append(
                path_state.Release(
                    observed_at, size, 1, delivered, stable_since
                )._asdict()
            )
        release = next(
            (row for row in candidates if row["ready_at"] - row["stable_since"] >= 3),
            None,
        )
        leading_run = list(
            next(groupby(candidates, key=lambda row: row["size_bytes"]))[1]
        )
        delivered = [row[2] for row in observations if has_deliveries]
        return {
            **candidates[-1],
            **{
                "intake": batch_id,
                "is_replay": is_replay,
                "first_seen": observations[0][0],
                "last_seen": observations[-1][0],
            },
            **{
                "since": candidates[-1]["stable_since"],
                "release": release,
                "lead": leading_run,
                "is_unbroken": leading_run == candidates,
            },
            **{
                "first_delivered": min(delivered, default=None),
                "last_delivered": max(delivered, default=None),
            },
            "is_orderly": delivered == sorted(delivered),
            **(
                {"made": release and release | {"released_at": batch_id}}
                if is_replay and has_deliveries
                else {}
            ),
        }

    for seed in range(30):
        rng, state, log, first_release = (
            random.Random(seed),
            path_state.PathState(),
            [],
            None,
        )
        sizes = list(accumulate(i % 3 == 0 and rng.random() < 0.99 for i in range(400)))
        arrivals = sorted(
            range(400), key=lambda observed_at: observed_at + 40 * (rng.random() < 0.1)
        )
        for batch_id, observed_at in enumerate(arrivals):
            log.append(
                (
                    observed_at,
                    -1 if rng.random() < 0.3 else sizes[observed_at],
                    batch_id,
                )
            )
            state.take(build_summary(log[-1:], batch_id, is_replay=False), wait=3)
            if "ranges" in (notice := state.notice(wait=3) or {}):
                rows_read = [
                    row
                    for first, last in notice["ranges"]
                    for row in log[first : last + 1]
                ]
                state.take(
                    build_summary(
                        [row for row in rows_read if row[0] >= notice["replay_from"]],
                        batch_id,
                        True,
                    ),
                    wait=3,
                )
                state.notice(wait=3)
                assert len(rows_read) < 200 and len(state.intakes) <= 24
            expected_release = build_summary(log, batch_id, is_replay=False)["release"]
            first_release = first_release or expected_release
            assert (state.settled and state.settled._asdict()) == expected_release
            assert (state.made and state.made.ready_at) == (
                first_release and first_release["ready_at"]
            )


def test_remote_poll_request_count_is_independent_of_inbox_size(tmp_path, monkeypatch):
    requests, original_locate = [], filesystem._locate

    class FakeObjectStore:
        """Fake object store client backed by a local directory."""

        type_name = "s3"

        def get_file_info(self, target):
            requests.append(target)
            return LocalFileSystem().get_file_info(target)

    def fake_locate(uri):
        return (
            (FakeObjectStore(), uri.replace("s3://made-up", str(tmp_path)))
            if uri.startswith("s3:")
            else original_locate(uri)
        )

    def poll() -> dict:
        requests.clear()
        reader = polling._PollingStreamReader(
            "s3://made-up/inbox", "inbox/", [".png"], str(tmp_path / "notes"), 2, 10**12
        )
        batches = [
            batch
            for partition in reader.partitions({}, reader.latestOffset())
            for batch in reader.read(partition)
        ]
        return {
            row["path"]: row["size_bytes"]
            for batch in batches
            for row in batch.to_pylist()
        }

    monkeypatch.setattr(filesystem, "_locate", fake_locate)
    assert poll() == {}
    sizes = {f"inbox/{size}.png": size for size in range(200)} | {
        "inbox/.hidden.PNG": 3
    }
    write_file_tree(
        tmp_path,
        {path: bytes(size) for path, size in sizes.items()}
        | {"inbox/a.txt": b"", "inbox/b.png/c": b""},
    )
    assert poll() == sizes and len(requests) == 4
    (tmp_path / "inbox/7.png").unlink()
    (tmp_path / "inbox/0.png").write_bytes(b"grown")
    assert poll() == {"inbox/7.png": None, "inbox/0.png": 5} and poll() == {}


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)
