import random
from collections import defaultdict

import numpy as np
import pytest

from leafline.llm import fingerprints
from leafline.llm.fingerprints import COMMON_KEY_MARKER, find_shared_fingerprints

FIELDS = ["key", "holders", "first_owner", "first_tag"]


@pytest.mark.parametrize(
    "limits",
    [{}, {"_COMMON_IN_SENDER": 10**6, "_COMMON_IN_BUCKET": 30, "_PER_BUCKET": 100}],
)
def test_postings_with_same_key_get_same_aggregates(spark, monkeypatch, limits):
    def generate_postings(batches):
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy()
            owners = batch["owner"].to_numpy()
            yield {
                "key": keys,
                "owner": owners.repeat(10),
                "tag": np.arange(len(keys)) % 10,
            }

    for name, value in limits.items():
        monkeypatch.setattr(fingerprints, name, value)
    rng = random.Random(0)
    rows = [
        (2 * int(rng.paretovariate(0.3)) % 2**60, owner, tag)
        for owner in range(300)
        for tag in range(10)
    ]
    keys_by_owner = [
        (owner, [key for key, row_owner, _ in rows if row_owner == owner])
        for owner in range(300)
    ]
    source = spark.createDataFrame(
        keys_by_owner + keys_by_owner[:5] * 40, "owner long, keys array<long>"
    ).repartition(3)
    expected = defaultdict(list)
    actual = defaultdict(list)
    aggregates = defaultdict(set)
    for key, *posting in rows:
        expected[key].append(tuple(posting))
    columns = ["owner", "tag", *FIELDS]
    schema = ", ".join(f"{name} long" for name in columns)
    shared = find_shared_fingerprints(
        source,
        generate_postings,
        400,
        FIELDS,
        lambda postings: {name: postings[name] for name in columns},
        schema,
    )
    for owner, tag, key, *aggregate in shared.collect():
        actual[key].append((owner, tag))
        aggregates[key].add(tuple(aggregate))

    assert aggregates[2] == {(COMMON_KEY_MARKER, 2, 0)}
    assert {key: sorted(set(postings)) for key, postings in actual.items()} == {
        key: postings
        for key, postings in expected.items()
        if postings[0][0] != postings[-1][0]
    }
    assert all(
        aggregates[key]
        in ({(COMMON_KEY_MARKER, key, 0)}, {(len(expected[key]), *expected[key][0])})
        for key in actual
    )
